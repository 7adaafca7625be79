"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that wrap a job with persisted output run it in a scratch directory and return that output.
Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a
reference.
"""
