"""Structured Streaming jobs.

Each module provides ``start(spark, settings)`` to run the job once or continuously, an accessor
for its output, and a named query, ``query(spark, data_dir)``, that replays a stored log to the end.
"""
