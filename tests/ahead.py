"""Precompute parametrised test results concurrently. Small Spark queries are mostly idle, so several can run at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def working_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `work` with the parameters of each selected test using the requesting fixture; yield futures by node ID."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
