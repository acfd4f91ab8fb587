"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write use
a new lake in the cluster's shared directory and leave the input tables unchanged. Each module has
a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
