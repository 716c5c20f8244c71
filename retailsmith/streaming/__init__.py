"""Incremental (Structured Streaming) versions of the ingest and history jobs.

Every runner reads new input only, keeps its progress in a checkpoint under
the shared folder, and writes each micro-batch to a folder named by its batch
id with overwrite, so a replayed batch (after a failure between write and
commit) rewrites the same files instead of adding rows.  Runs use the
``availableNow`` trigger: process what is there, then stop (a daily job).
"""
