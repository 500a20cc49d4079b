SELECT
    channel, plan_type, rentals, revenue,
    (((200 * revenue)::BIGINT + rentals) // (2 * rentals) * 0.01)::DECIMAL(10, 2) AS avg_revenue
FROM revenue_share_by_channel
