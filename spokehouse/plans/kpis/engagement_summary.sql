SELECT
    coalesce(sum(region_total), 0)::BIGINT AS total_registered_riders,
    coalesce(sum(region_active), 0)::BIGINT AS active_riders_last_30d,
    ((20000 * sum(region_active) + sum(region_total)) // (2 * sum(region_total)) * 0.01)::DECIMAL(5, 2)
        AS active_rider_engagement_ratio
FROM engagement_by_region
