"""Structured Streaming jobs that keep the index, the documents table and request statistics current.

Inputs arrive as Parquet files in landing folders, oldest first; each micro-batch takes the next
files, and the query's checkpoint records which ones it has taken, so a restarted job neither
loses nor repeats rows. Every micro-batch writes its results into its own ``batch_id=<n>``
folder, replacing that folder if the batch runs again, which makes the sinks exactly-once.
"""
