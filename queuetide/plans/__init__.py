"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query backed by a job runs it until the stored input is exhausted, in a new directory under ``spark.checkpoint.dir``,
and returns the job's output. A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL; the tests compare
the two results.
"""
