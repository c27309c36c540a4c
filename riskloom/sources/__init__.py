"""Readers and writers for tables, CSV files, topics, keyed tables, score logs and bundles."""
