SELECT
    user_id,
    region,
    (row_number() OVER (PARTITION BY region ORDER BY count_if(is_high_risk) DESC, sum(anomaly_score) DESC, user_id))
        ::INT AS risk_rank,
    count(*) AS rentals,
    count(*) FILTER (is_high_risk) AS high_risk_rentals,
    sum(anomaly_score)::BIGINT AS total_score,
    max(start_time) FILTER (is_high_risk) AS last_high_risk_at
FROM rentals_full
WHERE user_id <> ''
GROUP BY user_id, region
HAVING bool_or(is_high_risk)
QUALIFY risk_rank <= 20
