"""Data quality checks, reconciliations and monitors."""
