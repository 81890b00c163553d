"""Medallion layers: raw bronze, cleaned silver and the gold journey tables."""
