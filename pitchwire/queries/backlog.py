"""Run a streaming job as a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.sources.folders import scratch_path
from pitchwire.sources.tables import Tables
from pitchwire.streaming.job import BACKLOG, Job


def run_backlog(job_class: type[Job], spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new instance of `job_class` over its entire input table and return the result."""
    tables = Tables(spark, data_dir)
    scratch_dir = scratch_path(spark, job_class.__name__)
    job = job_class(spark, f"{scratch_dir}/output", f"{scratch_dir}/restart", tables)
    job.run(tables.path(job.reads), BACKLOG)
    return job.result()
