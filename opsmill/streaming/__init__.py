"""Stateful steps of the streaming jobs: what is kept for each key, and what late rows change."""
