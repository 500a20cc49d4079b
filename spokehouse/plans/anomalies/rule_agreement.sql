SELECT
    *,
    ((20000 * source_flagged + labelled_rentals) // nullif(2 * labelled_rentals, 0) * 0.01)::DECIMAL(5, 2)
        AS source_flagged_pct,
    ((20000 * rentals + sum(rentals) OVER ()) // (2 * sum(rentals) OVER ()) * 0.01)::DECIMAL(5, 2) AS rental_share_pct
FROM (
    SELECT
        COLUMNS('^flag_'), anomaly_score, is_high_risk,
        count(*) AS rentals,
        count(is_flagged) AS labelled_rentals,
        count(*) FILTER (is_flagged) AS source_flagged
    FROM facts
    GROUP BY ALL
)
