"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds reference
DuckDB SQL for the corresponding query module, which the tests use to compute expected results.
"""
