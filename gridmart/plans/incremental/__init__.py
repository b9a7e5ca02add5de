"""Incremental processing: upserts, corrections and change history."""
