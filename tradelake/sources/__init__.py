"""Readers for raw exchange data and storage for derived tables."""
