"""Readers and writers for Parquet tables, incoming CSV files, the calendar and exports."""
