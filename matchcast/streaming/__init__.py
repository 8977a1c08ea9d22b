"""Structured Streaming jobs over the landed feed.

Each job reads landed schedule files as a stream and keeps, in the state
store, the newest row seen so far per match_id (a streaming max_by
aggregation in update mode). Late rows are never dropped: an older row that
arrives late simply loses to the newer one already in state. Every micro-batch
hands the matches it changed to a foreachBatch sink that upserts them into
the job's tables; sinks are idempotent, so a batch replayed after a failure
leaves the same tables, and a restarted query resumes from its checkpoint.
"""
