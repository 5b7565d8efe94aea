"""Structured Streaming jobs: change application, raw archives, staging and sensor ingestion.

Every job keeps a checkpoint, so a restart resumes where the last committed micro-batch
ended.  Sinks are either append-only file sinks (exactly once with the checkpoint) or
``foreachBatch`` writers that give each batch its own partition, so a replayed batch
rewrites only what it wrote before.
"""
