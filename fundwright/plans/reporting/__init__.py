"""Queries that combine several analyses for the dashboard and the final report."""
