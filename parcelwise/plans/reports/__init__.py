"""Reports for input data quality, and for explaining and evaluating recommendations."""
