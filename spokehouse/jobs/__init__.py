"""Batch jobs that maintain the warehouse tables. Each is safe to rerun or to restart after an interruption."""
