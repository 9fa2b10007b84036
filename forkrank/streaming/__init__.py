"""Structured Streaming jobs over arriving table files.

Each job reads its table as a file stream, keeps its state (seen keys,
running aggregates) in the checkpoint, and writes with an exactly-once
sink: the file sink, or ``foreachBatch`` writing one folder per batch id so
that a replayed batch overwrites its own output.  The ``(spark,
source_dir)`` jobs run with ``availableNow`` and return the final table.
"""
