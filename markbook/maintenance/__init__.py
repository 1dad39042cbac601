"""Warehouse maintenance operations outside the regular load. Each is idempotent on the star schema."""
