"""Whole jobs: ingest requests into the archive and report over it."""
