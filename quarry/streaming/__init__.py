"""Incremental versions of the log-driven jobs, on Structured Streaming.

Each job reads its log as a stream of Parquet files, keeps per-key state in
Spark's state store (checkpointed, so a restart resumes without counting a row
twice), and merges each micro-batch's changed keys into a versioned snapshot
table, the way a data team maintains a current-state table without a table
format that supports updates.
"""
