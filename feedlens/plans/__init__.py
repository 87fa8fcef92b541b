"""Predefined queries over a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that modify
stored tables write to an isolated temporary store and return the data read back from it. Each
module has a companion ``<name>_sql.py`` with an independent DuckDB SQL implementation, which the
tests use as a reference.
"""
