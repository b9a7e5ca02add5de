"""Fuzzy matching of city and person names."""
