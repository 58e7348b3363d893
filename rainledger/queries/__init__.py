"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that binds one job or analysis to its tables
and to the dates in :mod:`rainledger.queries.scenario`. The input directory is read-only: queries
that write use a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, and the tests compare
their results.
"""
