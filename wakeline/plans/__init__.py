"""Predefined jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs that write files also take ``output_dir``, which defaults to a new subdirectory of
``spark.checkpoint.dir``. Each ``*_sql`` module is a DuckDB SQL reference implementation of its
sibling module, which the tests use to verify the results.
"""
