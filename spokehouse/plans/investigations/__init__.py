"""Abuse and theft investigation queries."""
