"""Structured Streaming jobs that process files arriving in a table's directory.

Corrections can arrive arbitrarily late, so no job uses a watermark or keeps history in Spark's
state store, where it could never be evicted. History is persisted in tables instead: each
micro-batch is merged into the affected partitions, and downstream results are recomputed. Tables
track their committed batches, so a batch that Spark replays after a restart is applied exactly
once. Each stream needs its own output directory.
"""
