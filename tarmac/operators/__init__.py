"""Reusable DataFrame operators: lookups, aggregates, newest-version merges, incremental counts."""
