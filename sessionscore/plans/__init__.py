"""Predefined queries over a directory of recorded tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be
expressed in plain SQL, an equivalent DuckDB query is defined next to the function as
``<NAME>_SQL``, and the tests compare their results.
"""
