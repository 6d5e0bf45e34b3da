"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns the started query. By default it processes the
available data and stops; with ``every`` it keeps running at that trigger interval. No job sets a
watermark, because late data must never be dropped. When restarted on the same lakehouse, a stream
resumes from its checkpoint without data loss or duplicates.
"""
