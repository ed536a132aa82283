"""Structured Streaming jobs.

No job sets a watermark, so late data is never dropped. Every sink is idempotent, so restarting from
a checkpoint causes no data loss or duplicates. Each named query `(spark, data_dir)` processes all
available data in its input table, stops, and returns the stored output.
"""
