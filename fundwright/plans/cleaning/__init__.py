"""Queries that clean the raw datasets."""
