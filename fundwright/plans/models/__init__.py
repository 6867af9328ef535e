"""Queries that train a model and return its predictions."""
