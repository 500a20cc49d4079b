SELECT
    start_time::DATE AS start_date,
    shown_channel AS channel,
    count(*) AS rentals,
    sum(price)::DECIMAL(20, 2) AS revenue,
    (((200 * sum(price))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_revenue
FROM trips
WHERE start_time IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
