"""Structured Streaming jobs: the continuous loader and live SILVER and GOLD tables."""
