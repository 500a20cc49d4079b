"""Machine learning models trained on the curated tables. Rentals are pre-aggregated in Spark before fitting."""
