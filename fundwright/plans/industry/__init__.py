"""Queries on industry-wide metrics."""
