"""Source profiling and data quality checks for rows that the daily jobs would reject, drop or duplicate."""
