"""Structured Streaming jobs.

Every job takes `(spark, data_dir, out_dir=None, inbox=None)`, processes the files added to the `Inbox` since its
checkpoint in `out_dir`, and returns its saved result. Without an inbox it replays the recorded log in `data_dir`.

No job sets a watermark: late rows are never dropped, and redelivered rows are counted only once.
"""
