"""Readers and writers: named tables, raw station files and the ORC archive."""
