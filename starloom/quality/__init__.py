"""Data quality checks, profiling and duplicate customer detection for the sales data."""
