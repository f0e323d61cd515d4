"""Dataset profiling: column types, summary statistics and chart data."""
