"""Structured Streaming jobs.

Records can arrive months late, and some have timestamps that are off by decades. A watermark would
drop the former and be advanced incorrectly by the latter, so no job uses one: a job's output tables
are the same regardless of input order or micro-batch boundaries.

Jobs keep their state in Spark's state store, where each micro-batch looks up only its own keys.
This state grows with the data, so it should be backed by RocksDB, as configured in `build_session`.
"""
