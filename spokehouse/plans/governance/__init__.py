"""Column masking and row-level security queries."""
