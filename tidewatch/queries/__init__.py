"""Predefined queries over a directory of stored tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries backed by
a streaming job replay the stored table through that job and return its output.

The ``*_SQL`` constants are equivalent reference queries in DuckDB SQL. The tests compare the two.
"""
