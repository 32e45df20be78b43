"""Readers for extracts and deliveries: Parquet, CSV, JSON and database tables."""
