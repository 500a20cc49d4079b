SELECT
    whole.* EXCLUDE (channel_share_pct),
    (
        ((2000000 * total_revenue + 100 * sum(total_revenue) OVER ())::HUGEINT
            // nullif((200 * sum(total_revenue) OVER ())::HUGEINT, 0)) * 0.01
    )::DECIMAL(5, 2) AS revenue_share_pct,
    plan_type,
    rentals AS plan_rentals,
    avg_revenue AS plan_avg_revenue,
    revenue AS plan_total_revenue
FROM revenue_by_channel AS whole
LEFT JOIN revenue_by_channel_plan USING (channel)
