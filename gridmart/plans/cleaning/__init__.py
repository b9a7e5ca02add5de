"""Data cleaning for the four feeds."""
