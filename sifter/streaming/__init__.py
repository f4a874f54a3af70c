"""Structured Streaming versions of the event-sourced jobs.

Each job reads a raw table as a stream of arriving Parquet files, keeps its
state in a checkpoint under the shared work folder, and writes every
micro-batch to its own ``batch_id=N`` folder with overwrite. A batch replayed
after a restart therefore rewrites the same folder instead of adding rows,
and the current result is read back from those folders.
"""
