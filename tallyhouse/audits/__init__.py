"""Data quality checks on inputs and run results, for errors that reconciliation would mask."""
