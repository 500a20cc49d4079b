SELECT
    plan_type,
    count(DISTINCT user_id) AS plan_active_riders,
    (((200 * sum(price))::BIGINT + count(price)) // (2 * count(price)) * 0.01)::DECIMAL(10, 2) AS avg_price,
    count(*) AS rentals_in_30d
FROM recent_trips
GROUP BY ALL
