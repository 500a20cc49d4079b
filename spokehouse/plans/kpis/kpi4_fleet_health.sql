SELECT
    unnest(fleet),
    bike_id, bike_type, status, battery_level, odometer_km, last_service_date, is_healthy,
    checks[2] AS is_battery_ok, checks[1] AS is_service_age_ok, checks[3] AS is_odometer_ok, maintenance_flag
FROM (SELECT *, (SELECT summary FROM fleet_summary AS summary) AS fleet FROM bike_checks)
