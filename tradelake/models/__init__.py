"""Warehouse table definitions, implemented as DataFrame transformations."""
