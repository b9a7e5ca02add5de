"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in gridmart depends on this package. ``queries`` runs each operator on a data
directory.
"""
