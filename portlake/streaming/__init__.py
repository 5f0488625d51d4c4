"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder under the shared
folder (``spark.checkpoint.dir``), so a stopped run restarts where it left
off, and every sink write is keyed by micro-batch id so a replayed batch
replaces its own output instead of adding to it.
"""
