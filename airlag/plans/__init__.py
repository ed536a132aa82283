"""Batch jobs.

Each module has the same three kinds of function: DataFrame transformations, jobs that take source
and target paths, and named queries `(spark, data_dir)` that run on a directory of Parquet tables.
Named queries write any output to a new path in shared scratch storage.
"""
