"""Queries on prices aligned to the trading calendar."""
