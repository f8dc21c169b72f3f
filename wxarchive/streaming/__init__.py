"""Structured Streaming jobs: continuous archive ingest and live yearly maxima."""
