"""Structured Streaming jobs that update tables as files arrive.

Late data is always processed regardless of delay, so no stream sets a watermark.
"""
