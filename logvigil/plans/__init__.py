"""Batch jobs.

Each job is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is either
a data directory containing ``<name>.parquet`` tables or the job's main input. Jobs that write data
accept an ``output`` directory, which defaults to shared scratch space.
"""
