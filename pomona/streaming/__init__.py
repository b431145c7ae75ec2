"""Continuous jobs on Structured Streaming: each takes a streaming DataFrame and sink folders.

Jobs write through ``foreachBatch`` into folders keyed by the micro-batch id with dynamic
partition overwrite, so a batch replayed after a restart replaces its own output instead
of adding to it; the hourly health table, one row per hour, is rewritten whole by each
batch. Progress and operator state live in the checkpoint folder.
"""
