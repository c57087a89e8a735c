"""Structured Streaming versions of the batch jobs and reports.

No query uses a watermark, because trips can arrive weeks late and must still be counted. Every sink
is idempotent per micro-batch, so restarting from a checkpoint neither loses nor duplicates trips.
"""
