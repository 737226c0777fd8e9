"""Readers and writers for tables, small JSON files and layered tables."""
