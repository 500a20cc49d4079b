SELECT * FROM rentals_full WHERE anomaly_score >= 2
