"""Structured Streaming versions of the incremental jobs.

Every stream reads files with a declared schema, keeps its progress in a
checkpoint, and writes each micro-batch through ``foreachBatch`` to a folder
keyed by the batch id. A batch that is replayed after a failure overwrites
its own folder, so outputs are exactly-once even though the sink is plain
parquet.
"""
