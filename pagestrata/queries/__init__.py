"""Built-in queries and jobs. Each takes a SparkSession and a directory of input tables.

Output goes to a new directory under ``spark.checkpoint.dir``; the inputs are never modified.
The ``*_sql`` modules hold equivalent DuckDB SQL that the tests use to compute expected results.
"""
