"""Structured Streaming jobs: export ingestion and continuously maintained reports.

Every job checkpoints its progress and state in a checkpoint location and
writes each micro-batch with ``foreachBatch`` into a folder named by the
batch id, replacing that folder if the batch is replayed after a failure.
Together with the checkpoint this gives exactly-once output: a restart
resumes from the last committed batch, and a replayed batch overwrites
rather than duplicates its output.
"""
