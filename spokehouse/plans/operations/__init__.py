"""Operational analytics queries."""
