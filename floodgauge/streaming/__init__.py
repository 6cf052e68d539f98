"""Structured Streaming jobs.

Messages can arrive hours late and none may be dropped, so the jobs do not use watermarks. Seen
message IDs and all running results are stored in tables, and each micro-batch merges into the rows
it affects, regardless of their age. Every commit carries its batch's label, so replaying a batch
after a failure is idempotent.

A stream argument can be either a path to Parquet files or any streaming DataFrame with the
expected columns.
"""
