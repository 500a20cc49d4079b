SELECT
    start_zone AS city_zone,
    count(*) AS zone_rentals,
    count(*) FILTER (is_high_risk) AS zone_high_risk,
    ((20000 * zone_high_risk + zone_rentals) // (2 * zone_rentals) * 0.01)::DECIMAL(5, 2) AS zone_anomaly_pct
FROM facts
GROUP BY start_zone
