"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer that is ready to start, so the caller
chooses the trigger. Uploads can arrive weeks late and must not be dropped, so there are no watermarks.
State that grows with the log is stored in day-partitioned tables, and each micro-batch reads only the days it needs.
"""
