"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late-arriving rows update the stored results and are never dropped.
"""
