"""Runnable jobs: each reads the stored tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults;
the clock-dependent ones take ``as_of`` (UTC text or datetime).
"""
