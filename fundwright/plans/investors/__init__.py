"""Queries on investors and their transactions."""
