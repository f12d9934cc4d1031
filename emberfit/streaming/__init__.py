"""Streaming jobs that incrementally update a table as input files arrive.

Each takes a Spark session, an input folder and an ``output_dir``. A call processes the files that
have arrived since the last call with that ``output_dir``, ``files_per_batch`` at a time, and
returns the resulting table. Output is exactly-once across restarts: Spark replays the uncommitted
micro-batch, and every write is keyed by its batch ID.
"""
