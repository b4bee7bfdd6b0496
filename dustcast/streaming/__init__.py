"""Structured Streaming jobs that keep the typed tables and the daily rollup current."""
