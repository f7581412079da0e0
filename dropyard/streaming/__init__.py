"""Structured Streaming jobs. The order feeds and worker reports share one
``foreachBatch`` (both write tasks and notifications); worker heartbeats run as
a keyed stateful stream."""
