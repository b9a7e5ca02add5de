"""Data quality checks and profiling to run on the feeds before loading."""
