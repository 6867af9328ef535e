"""Queries on raw responses landed from the NAV feed."""
