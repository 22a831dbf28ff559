"""Structured Streaming jobs over landed fetch files.

Landing folders are read as file streams with declared schemas; by default a
table's files are named ``{table}.parquet``, and ``file_pattern`` (a glob in
which ``{table}`` stands for the table name, such as ``{table}-*.parquet``)
picks up dated landing files.  Each
micro-batch is folded into a stored, date-partitioned Parquet table by
``foreachBatch``: the batch is reduced to one row per key, merged with the
stored rows of the partitions it touches and those partitions are rewritten.
Progress is checkpointed, and every merge is keyed by the micro-batch id and
idempotent, so a restart resumes without loss and a replayed batch changes
nothing.  No unbounded state is kept in the streaming engine: the stored
table is the state.
"""
