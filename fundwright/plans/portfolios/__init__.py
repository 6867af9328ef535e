"""Queries on scheme portfolio holdings."""
