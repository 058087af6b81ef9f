"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of tables.

Queries that write use a fresh scratch directory and return the data read back from it. Where a
query can be expressed in plain SQL, an accompanying ``*_SQL`` constant gives a DuckDB reference
implementation that is not designed to scale. The tests check each query against its reference SQL.
"""
