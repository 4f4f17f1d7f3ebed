"""Structured Streaming jobs: incremental stock state, running revenue,
monthly payment routing and student record ingest.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into stored tables. What a batch adds is labelled by the
query's id and the batch's number, so a query restarted from its checkpoint
neither loses nor repeats a batch, and another query's batches are never
taken for its own.
"""
