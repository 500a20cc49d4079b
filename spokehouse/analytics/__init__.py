"""Analytics on the curated tables. ``stations``, ``bikes`` and ``users`` hold current dimension rows only."""
