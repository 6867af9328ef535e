"""Streaming queries that process all available input files and return the resulting table."""
