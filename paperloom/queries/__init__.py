"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)``. Queries that write output also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
DuckDB SQL, used as a reference implementation in the tests.
"""
