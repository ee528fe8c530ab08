"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take ``out``, the
output directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
DuckDB SQL reference implementations that the tests compare results against.
"""
