"""Readers and writers for Parquet feeds, CSV folders, tables with atomic commits and databases."""
