"""Structured Streaming jobs.

``start_<job>(run)`` starts a job and returns a handle to it. The corresponding ``(spark, source)``
function runs the same job over all available input and returns the final result.
"""
