"""Named queries over a data directory.

Each query takes a SparkSession and a directory containing `schemas.INPUT_TABLES` as `<name>.parquet`, and returns a
DataFrame. A query that wraps a job runs it end to end against its own tables in the shared scratch directory
and returns the persisted output. The data directory is never modified.
"""
