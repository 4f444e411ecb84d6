"""Readers and writers for input tables, the warehouse, saved JSON documents and page directories."""
