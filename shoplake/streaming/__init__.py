"""Structured Streaming jobs: the log split, the change router, daily active devices and the
order-wide join. Each keeps its progress in a checkpoint and writes through idempotent sinks."""
