"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take an `output_dir`, which defaults to a new subdirectory of the
cluster's shared directory. The `_sql` modules are plain SQL reference implementations used by the tests.
"""
