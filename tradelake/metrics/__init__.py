"""Metrics layer: named measures and dimensions over the warehouse, and the dashboard datasets built from them."""
