"""Queries and bulk updates for a forest of funded activities and their members."""
