"""Jobs that process raw CSV files in landing folders."""
