"""Predefined queries: functions of (spark, data_dir) that run a job with its default settings.

`data_dir` holds the source tables as `<name>.parquet`. Job output goes to a scratch directory that
exists for the lifetime of the application; to keep it, call the job directly or use the CLI.

Where a query can be expressed in SQL, an adjacent constant holds a DuckDB reference implementation,
written for clarity rather than scale. The tests check each query against its reference SQL.
"""
