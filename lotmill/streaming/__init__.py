"""Structured Streaming jobs.

Each job streams a directory of Parquet files and updates tables in `output_dir`. When restarted with
the same output, it resumes from its checkpoint. Out-of-order and late data don't affect the results,
so there are no watermarks. The `_sql` modules define the expected final tables in SQL for the tests.
"""
