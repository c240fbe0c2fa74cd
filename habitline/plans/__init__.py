"""Predefined queries that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries expressible in SQL have an equivalent DuckDB SQL constant next to
the function. It serves as the query's specification, and the tests compare the two results.
"""
