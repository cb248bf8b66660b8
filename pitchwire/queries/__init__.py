"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query backed by a streaming job processes the whole table as a backlog and returns the job's output. All writes
go to a new directory under `spark.checkpoint.dir`. Most queries have an accompanying `.sql` file with a DuckDB
reference implementation; the tests compare the two results.
"""
