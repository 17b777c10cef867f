"""Trader, execution quality and market structure analytics that extend the warehouse tables."""
