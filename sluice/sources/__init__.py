"""Readers for the raw source tables and the CSV export lines."""
