"""Batch jobs for Silver, the marts, the daily refresh and downstream reports.

Each module provides DataFrame transformations that work on any tables the caller supplies, and job entry points
that take ``(spark, data_dir)`` and apply those transformations to a dataset directory.
"""
