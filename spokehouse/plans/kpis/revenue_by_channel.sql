SELECT
    shown_channel AS channel,
    count(*) AS total_rentals,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    (((200 * sum(price))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS arr_by_channel,
    min(price) AS min_price,
    max(price) AS max_price,
    (
        sign(sum(duration_min))
        * (((200 * abs(sum(duration_min)))::BIGINT + count(duration_min)) // (2 * count(duration_min))) * 0.01
    )::DECIMAL(10, 2) AS avg_duration_min,
    (((2000 * sum(distance_km))::BIGINT + count(distance_km)) // (2 * count(distance_km)) * 0.001)::DECIMAL(10, 3)
        AS avg_distance_km,
    count(DISTINCT user_id) AS unique_riders,
    count(*) FILTER (is_high_risk) AS high_risk_count,
    any_value(share) AS channel_share_pct
FROM facts
JOIN (SELECT DISTINCT channel, channel_share_pct FROM revenue_share_by_channel) AS shares (name, share)
    ON name IS NOT DISTINCT FROM shown_channel
WHERE price IS NOT NULL
GROUP BY shown_channel
