"""DataFrame operators over log rows and their side tables.

Each operator takes and returns DataFrames and runs unchanged on a batch or
inside a stream's micro-batch: message identity, skew-safe per-partition
ordering, decoding, offsets and consumer lag, log health checks, compaction,
the saved-records table, delivery reports, and client stages.
"""
