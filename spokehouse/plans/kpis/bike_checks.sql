-- Each current bike against the maintenance thresholds on 2025-03-01; `checks` is in order of urgency.
SELECT
    *,
    [
        DATE '2025-03-01' - last_service_date <= 90,
        is_ebike IS NOT TRUE OR battery_level >= 25,
        odometer_km < 10000,
        status IN ('ACTIVE', 'AVAILABLE', 'IN_SERVICE')
    ] AS checks,
    checks[1] AND checks[2] AND checks[3] AND checks[4] AS is_healthy,
    coalesce(['SERVICE_OVERDUE', 'LOW_BATTERY', 'HIGH_ODOMETER', 'INACTIVE'][list_position(checks, false)], 'HEALTHY')
        AS maintenance_flag
FROM current_bikes
