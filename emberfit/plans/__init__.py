"""Batch jobs.

Each job takes a Spark session and an input directory and returns its result as a DataFrame. Jobs
that write tables or models also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each ``NAME_sql`` module holds DuckDB reference queries for the jobs in ``NAME`` that can be
expressed in SQL. The tests compare job output against these queries.
"""
