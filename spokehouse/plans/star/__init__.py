"""Star schema queries."""
