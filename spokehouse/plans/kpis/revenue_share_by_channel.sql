SELECT
    channel, plan_type, rentals,
    (cents * 0.01)::DECIMAL(20, 2) AS revenue,
    ((20000 * channel_cents + all_cents) // nullif(2 * all_cents, 0) * 0.01)::DECIMAL(5, 2) AS channel_share_pct,
    ((20000 * cents + channel_cents) // nullif(2 * channel_cents, 0) * 0.01)::DECIMAL(5, 2) AS plan_share_pct,
    ((20000 * cents + all_cents) // nullif(2 * all_cents, 0) * 0.01)::DECIMAL(5, 2) AS total_share_pct
FROM (
    SELECT *, sum(cents) OVER (PARTITION BY channel) AS channel_cents, sum(cents) OVER () AS all_cents
    FROM (
        SELECT shown_channel, shown_plan, count(*), sum((price * 100)::BIGINT)
        FROM trips
        WHERE price IS NOT NULL
        GROUP BY ALL
    ) AS lines (channel, plan_type, rentals, cents)
)
