"""Structured Streaming jobs: landing, scoring, refresh, alerting and running validation."""
