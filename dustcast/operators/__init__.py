"""Reusable DataFrame operators: keep-latest, rollups, ranking, filling and statistics."""
