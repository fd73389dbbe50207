"""Structured Streaming jobs over reading files as they arrive.

Raw reading records land as Parquet files in a landing folder; each job
reads that folder as a file stream with the explicit raw schema and keeps
its progress in a checkpoint, so it can stop at any point and resume
without losing or repeating work.
"""
