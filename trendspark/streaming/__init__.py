"""Structured Streaming jobs that incrementally update stored tables.

A return may be corrected more than a year after its trade date, so none of these jobs uses a
watermark: late data is always processed, regardless of age.
"""
