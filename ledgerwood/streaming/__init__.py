"""Structured Streaming jobs that keep stored tables up to date.

Each takes a streaming DataFrame and a ``Store`` and returns a ``DataStreamWriter``, so the caller
chooses the trigger. No job sets a watermark, so rows are never dropped for a late event time.
"""
