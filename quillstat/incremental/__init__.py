"""Persistent tables that ingest a log incrementally, in batches.

Each merge is a single commit to the output directory, labelled by batch. Merges are idempotent:
committed batches are skipped and interrupted ones can be retried. Rows are only replaced by newer
rows, so the final table doesn't depend on how the log is batched, ordered or replayed.
"""
