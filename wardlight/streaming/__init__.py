"""Structured Streaming jobs that incrementally update the tables in a store as files arrive.

Stays are entered and corrected months late, so no job sets a watermark and late data is never dropped.
"""
