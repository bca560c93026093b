"""Predefined queries over a dataset directory, each a function taking `(spark, data_dir)`.

Queries that modify tables write to a sandbox lake, never to the dataset. Each module has a
companion `*_sql.py` with equivalent DuckDB SQL, which the tests use as a reference.
"""
