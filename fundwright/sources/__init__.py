"""Schemas, readers and writers for the raw, processed and published tables."""
