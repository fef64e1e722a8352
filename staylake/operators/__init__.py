"""Reusable DataFrame operators: ranking, key lookups, aggregates, top-k, rolling windows."""
