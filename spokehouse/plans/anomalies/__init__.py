"""Anomaly detection rule queries."""
