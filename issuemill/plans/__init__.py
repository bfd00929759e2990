"""Batch jobs. Each takes a SparkSession and a table source, and returns a DataFrame.

Jobs that write output also take a ``target`` directory and return rows read back from it. Without
a target, they write to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module,
written for clarity rather than scale. The tests compare their results.
"""
