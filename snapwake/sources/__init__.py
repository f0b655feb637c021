"""Readers and writers for extracts, change files and safely published tables."""
