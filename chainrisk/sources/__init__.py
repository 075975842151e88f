"""Readers and writers of landed tables, raw files, CSV features and run records."""
