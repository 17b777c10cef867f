"""Streaming tables that are updated incrementally as fill files arrive."""
