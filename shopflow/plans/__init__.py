"""Batch reports and backfills: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
