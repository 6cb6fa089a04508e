"""Structured Streaming jobs: continuous silver grading and continuously maintained daily KPIs."""
