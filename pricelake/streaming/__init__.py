"""Streaming jobs that read new files from a directory and incrementally update stored tables.

Corrections can arrive arbitrarily late, so a watermark would drop data and a state store would grow
without bound. State is kept in the stored tables instead. Payloads span years of history, so their
batches are appended as deltas, which are merged on read and compacted as they accumulate. Trades
are recent, so their batches are merged into the few partitions they affect.

On restart, Spark replays the last micro-batch. Every write is either idempotent or committed with a
receipt (idempotency key) for its batch, so no data is lost or double-counted.
"""
