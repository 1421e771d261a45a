"""Structured Streaming jobs.

Each consumer processes micro-batches with ``foreachBatch`` and writes
the batch's output under ``batch_id=N`` with dynamic partition overwrite:
a batch replayed after a failure replaces exactly its own earlier output,
and progress is recorded in the query's own checkpoint only after the
batch has been written. No watermark is used, so late rows always count.
"""
