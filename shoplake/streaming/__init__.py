"""Continuous ingestion with Structured Streaming.

Late data is always accepted, so a watermark could never evict anything from Spark's state store. The
stored tables hold the state instead. Each micro-batch is merged into them idempotently and independently of
arrival order, which turns the stream's at-least-once delivery into exactly-once results.
"""
