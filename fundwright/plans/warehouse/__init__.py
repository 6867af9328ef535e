"""Queries that build the star schema and report on it."""
