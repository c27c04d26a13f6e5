"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job stores its checkpoint and output under one directory and resumes when restarted on it.
Flight records can arrive months late, so no job uses a watermark and late rows are never dropped.
"""
