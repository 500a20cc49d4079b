"""Structured Streaming jobs. Late data is never dropped by a watermark, and all state is stored in tables."""
