"""Queries that ingest files from the landing zone."""
