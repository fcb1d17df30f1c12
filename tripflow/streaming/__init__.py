"""Structured Streaming jobs that update tables as new files arrive.

Every job takes a streaming DataFrame from ``tripflow.sources`` and a ``StreamTarget``, and processes each
input row exactly once across restarts.
"""
