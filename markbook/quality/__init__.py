"""Data quality checks. Parquet enforces no constraints, so each rule is a query that returns its violations."""
