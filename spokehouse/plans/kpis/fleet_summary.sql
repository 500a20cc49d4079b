SELECT
    count(*) AS total_bikes,
    count(*) FILTER (is_healthy) AS healthy_bikes,
    ((20000 * healthy_bikes + total_bikes) // nullif(2 * total_bikes, 0) * 0.01)::DECIMAL(5, 2)
        AS fleet_maintenance_health_index,
    count(*) FILTER (is_ebike) AS total_ebikes,
    count(*) FILTER (NOT checks[2]) AS low_battery_ebikes,
    count(*) FILTER (NOT checks[1]) AS overdue_service_bikes,
    count(*) FILTER (NOT checks[3]) AS high_odometer_bikes,
    count(*) FILTER (NOT checks[4]) AS inactive_bikes
FROM bike_checks
