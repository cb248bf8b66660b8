from __future__ import annotations

import pytest

from pitchwire.cli import STREAMING_JOBS, main
from pitchwire.queries.catalog import all_queries
from pitchwire.sources.store import LOAD_STRIDE
from tests.compare import assert_matches_sql
from tests.rows import write_stream_file, signal


def test_list_prints_all_jobs_and_queries_with_descriptions(capsys):
    main(["list"])
    entries = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in entries] == [*STREAMING_JOBS, *all_queries()]


def test_streaming_job_writes_plain_parquet(spark, awkward_dir, tmp_path):
    command = f"stream odds-triggers --input {awkward_dir}/match_events.parquet --output {tmp_path}/out"
    for _ in range(2):
        main([*command.split(), "--restart", f"{tmp_path}/restart"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/triggers").drop("load"),
        "odds_trigger_job",
        awkward_dir,
    )


def test_query_writes_to_output_directory(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "sequence_gaps",
            "--tables",
            awkward_dir,
            "--output",
            f"{tmp_path}/gaps",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/gaps"), "sequence_gaps", awkward_dir
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [
        "recover-wal --input {tables}/wal_lines.parquet --restart {output}/restart",
        "compact-wal --input {tables}/wal_lines.parquet",
        "load-warm-store --input {tables}/match_events.parquet --tables {tables}",
        "republish --input {tables}/match_events.parquet",
        "queue-markets --input {tables}/match_events.parquet",
        "settle-markets --input {tables}/match_events.parquet --tables {tables}",
        "purge-tokens --tables {tables}",
        "settle-pushes --input {tables}/push_attempts.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_maintenance_jobs_write_to_output_directory(awkward_dir, tmp_path, command):
    main(
        [
            *command.format(tables=awkward_dir, output=tmp_path).split(),
            "--output",
            str(tmp_path),
        ]
    )
    assert any(tmp_path.glob("**/load=1/**/*.parquet"))


@pytest.mark.usefixtures("spark")
def test_sweep_prints_obsolete_directories(awkward_dir, tmp_path, capsys):
    main(
        [
            "load-latencies",
            "--input",
            f"{awkward_dir}/match_events.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    main(
        [
            "sweep",
            "LATENCY",
            "--store",
            str(tmp_path),
            "--as-of",
            "2025-12-30T23:59:59.9999Z",
        ]
    )
    assert capsys.readouterr().out.split() == [f"{tmp_path}/version=1"]


@pytest.mark.usefixtures("spark")
def test_old_snapshots_are_listed_as_superseded(tmp_path, capsys):
    job_args = [
        "eager-fusion",
        "--output",
        f"{tmp_path}/out",
        "--restart",
        f"{tmp_path}/restart",
    ]
    for i in range(3):
        write_stream_file(tmp_path / "inbox", "raw_signals", [signal(i, i)])
    main(["stream", *job_args, "--input", f"{tmp_path}/inbox", "--files-per-load", "1"])
    main(["superseded", *job_args])
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/restart/waiting/load={LOAD_STRIDE}"
    ]
