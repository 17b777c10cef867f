"""Data quality checks, audits and reconciliations."""
