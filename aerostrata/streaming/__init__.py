"""Structured Streaming jobs that keep tables up to date as files land.

Records may arrive weeks late and must still be processed, so no job sets a watermark. Every sink is idempotent:
replaying a micro-batch after a restart produces the same tables.
"""
