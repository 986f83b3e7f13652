"""Structured Streaming jobs over the log: sequencing, sinks and restarts.

Each job is one streaming query whose ``foreachBatch`` runs the same
DataFrame transforms as the batch backfills.  Every write is keyed by the
micro-batch id, so a batch that Spark runs again after a failure replaces its
own output instead of adding to it.
"""
