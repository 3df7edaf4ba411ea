"""Structured Streaming versions of the incremental loads.

Every job reads its input as a file stream, keeps its progress in a checkpoint under the shared
folder, and writes through ``foreachBatch`` into tables whose updates are idempotent per batch:
a batch re-run after a failure rewrites the same partitions with the same rows.
"""
