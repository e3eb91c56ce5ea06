"""Readers and writers for catalog data."""
