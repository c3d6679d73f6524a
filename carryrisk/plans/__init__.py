"""Named queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Each query module has a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL.
The tests compare their results.
"""
