"""Structured Streaming jobs for file ingestion, monitoring and incremental training.

No job sets a watermark, so late data is never dropped. Each job stores its checkpoint and output
tables in one directory, and resumes from it with exactly-once semantics.
"""
