"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Each ``start_*_stream`` function starts a query that resumes from its checkpoint under ``output_dir``; each ``read_*``
function returns the resulting table. Batch boundaries, arrival order and restarts do not affect the result.
"""
