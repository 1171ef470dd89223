"""Structured Streaming jobs that keep curated tables and totals current."""
