"""Structured Streaming jobs: continuously maintained tables fed by arriving cell rows or lines."""
