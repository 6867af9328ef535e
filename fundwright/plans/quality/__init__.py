"""Queries that profile the raw data and audit the cleaned data."""
