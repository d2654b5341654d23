"""Structured Streaming jobs: page-view staging, quarantine, late alerts, hourly counts, and the
opportunity change stream.

Each stream is read from a landing folder of delivery files and processed with ``foreachBatch``.
Every output records the batch id that wrote it, so a batch that is replayed after a restart
skips the outputs it already committed and recomputes the others from the state as it was before
that batch: progress lives in the query's checkpoint folder, and no row is lost or repeated.
"""
