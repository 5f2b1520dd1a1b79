"""Batch jobs and reports.

Each module covers one topic. It defines DataFrame transformations, followed by the named
queries that run them on a directory of tables: ``query(spark, data_dir)``.
"""
