"""Readers and writers for tables, raw feeds, the registry database and intermediate results."""
