"""Turn crawled web pages into a layered, deduplicated and audited warehouse with Spark."""

__version__ = "0.1.0"
