"""Structured Streaming jobs that incrementally update tables as files arrive.

These jobs do not use watermarks: a correction can apply to a match of any age, so late data is
never dropped. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
