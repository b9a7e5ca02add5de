"""Star schema loading."""
