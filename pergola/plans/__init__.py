"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables. A query that needs a feature store runs its job against a
new store in the shared directory and returns the stored output. Most modules have a matching
``*_sql`` module with equivalent DuckDB queries; the tests compare their results.
"""
