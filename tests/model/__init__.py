"""Brute-force reference implementations of the queries in row-by-row Python, without Spark."""
