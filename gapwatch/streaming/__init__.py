"""Structured Streaming jobs.

Checks can arrive months late and must still be processed, so no job uses a watermark, and Spark's
state store would grow without bound. State is kept in the output tables instead, where each
micro-batch reads only the partitions it affects. Every batch is idempotent, so restarting from the
checkpoint gives exactly-once results.
"""
