"""Structured Streaming versions of the jobs.

Source tables land as Parquet files in landing folders; each stream reads
them in arrival order and keeps its results current. Progress lives in the
stream's checkpoint folder, and every per-batch write is keyed by the batch
id and reuses a completed write, so a stream stopped at any point resumes
without losing or double-counting rows.
"""
