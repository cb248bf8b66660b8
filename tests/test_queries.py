"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from pitchwire.queries.catalog import all_queries
from tests.ahead import working_ahead
from tests.compare import STATEMENTS, assert_matches_sql
from tests.rows import write_tables

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    with working_ahead(
        request, lambda name, tables: QUERIES[name](spark, folders[tables]).toArrow()
    ) as results:
        yield results


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, query_results, folders, name, tables):
    """Queries without reference SQL are only smoke-tested here; the estimate and record tests check their rows."""
    result = query_results[request.node.nodeid].result()
    if name in STATEMENTS:
        assert_matches_sql(result, name, folders[tables])
    else:
        assert (result.num_rows == 0) == (tables == "empty")
