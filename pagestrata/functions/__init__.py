"""Scalar expression builders. Each takes Spark SQL expressions and returns one for use in ``selectExpr``."""
