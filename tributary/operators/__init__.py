"""Dataset operators: change-log replay, quality checks and reports."""
