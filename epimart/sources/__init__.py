"""Readers and writers for files, document collections, catalog tables and SQL databases."""
