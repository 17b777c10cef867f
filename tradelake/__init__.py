"""Spark trading analytics for raw data from a perpetual futures exchange."""
