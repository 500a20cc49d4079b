SELECT
    region,
    count(*) AS region_total,
    count(*) FILTER (is_active) AS region_active,
    ((20000 * region_active + region_total) // (2 * region_total) * 0.01)::DECIMAL(5, 2) AS region_engagement_pct
FROM (SELECT region, user_id IN (SELECT user_id FROM recent_trips) AS is_active FROM current_users)
GROUP BY region
