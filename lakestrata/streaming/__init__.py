"""Structured Streaming jobs. Each reads a landing folder as a file stream, keeps its
progress (and any aggregation state) in a checkpoint location, and writes through
``foreachBatch`` with merges keyed by the micro-batch id, so a batch replayed after a
failure or restart changes nothing."""
