"""Readers for raw files and input tables, and writers for published tables."""
