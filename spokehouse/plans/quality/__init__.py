"""Data quality queries."""
