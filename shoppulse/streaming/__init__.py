"""Continuous forms of the jobs, on Structured Streaming.

Every job checkpoints its progress in its own folder, writes through
idempotent sinks (a replayed micro-batch rewrites exactly its own output),
and runs every five seconds by default or, with ``every=None``, until the
available input is consumed.
"""
