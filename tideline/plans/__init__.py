"""Batch jobs that read input tables, apply operators, write any outputs and return a report.

Every job takes `(spark, data_dir, out_dir=None)`; see `tideline.store.workspace.Workspace` for the two directories.
The `*_sql` modules hold DuckDB reference queries that the tests compare the reports against.
"""
