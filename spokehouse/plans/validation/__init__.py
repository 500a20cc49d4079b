"""Validated layer queries."""
