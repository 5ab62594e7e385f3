"""Data sources and sinks: schemas, input directories, output tables, staging and HTTP."""
