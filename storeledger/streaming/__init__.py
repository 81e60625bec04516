"""Structured Streaming jobs: continuous landing and continuously updated marts.

Every stream checkpoints its progress and state in a folder the caller
names, and writes through ``foreachBatch`` into tables partitioned by
micro-batch id with dynamic partition overwrite.  A micro-batch replayed
after a restart rewrites its own partition, so nothing is counted twice.
"""
