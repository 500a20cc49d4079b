SELECT
    CASE grouping(city_zone, channel, revenue_bucket)
        WHEN 0 THEN 'BUCKET' WHEN 1 THEN 'CHANNEL' WHEN 3 THEN 'ZONE' ELSE 'TOTAL'
    END AS grain,
    city_zone, channel, revenue_bucket,
    count(*) AS rentals,
    count(DISTINCT nullif(user_id, '')) AS riders,
    sum(price)::DECIMAL(20, 2) AS revenue,
    sum(if(is_high_risk, price, 0))::DECIMAL(20, 2) AS high_risk_revenue
FROM (SELECT * REPLACE (shown_channel AS channel), start_zone AS city_zone FROM facts WHERE price IS NOT NULL)
GROUP BY ROLLUP (city_zone, channel, revenue_bucket)
HAVING count(*) > 0
