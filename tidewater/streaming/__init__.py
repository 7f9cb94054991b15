"""Structured Streaming jobs that keep tables current from append-only event files.

Each job reads its events with ``readStream``, applies every micro-batch in
``foreachBatch`` with writes that are safe to repeat (append-only logs
deduplicated by event id, partition overwrites keyed by hash buckets, state
versions keyed by batch id), and keeps its offsets in a checkpoint, so a
stopped job resumes without applying an event twice. The rules are the batch
operators' own, so the final tables equal the batch results.
"""
