WITH seen_facts AS (
    SELECT login, facts.* FROM rentals_for_zone JOIN facts USING (rental_id)
),
seen_riders AS (
    SELECT login, user_id
    FROM user_role_mapping
    JOIN current_users ON role_type IN ('MANAGER', 'ANALYST') OR (role_type = 'OPS' AND region = mapped_region)
),
figures AS (
    SELECT
        login,
        role_type,
        (
            SELECT count(*) FROM current_stations
            WHERE role_type IN ('MANAGER', 'ANALYST') OR (role_type = 'OPS' AND city_zone = mapped_zone)
        ) AS stations,
        (SELECT count(*) FROM seen_facts WHERE login = staff.login) AS rentals,
        (SELECT count(*) FROM seen_facts WHERE login = staff.login AND is_high_risk) AS risky,
        (SELECT sum(price) FROM seen_facts WHERE login = staff.login) AS revenue,
        (SELECT count(*) FROM seen_riders WHERE login = staff.login) AS riders,
        (
            SELECT count(DISTINCT user_id) FROM seen_riders JOIN seen_facts USING (login, user_id)
            WHERE login = staff.login AND start_time >= TIMESTAMP '2025-01-30'
        ) AS active
    FROM user_role_mapping AS staff
)
SELECT
    login, role_type, stations AS total_stations, rentals AS total_rentals, risky AS high_risk_rentals,
    ((20000 * risky + rentals) // nullif(2 * rentals, 0) * 0.01)::DECIMAL(5, 2) AS anomalous_rental_probability_score,
    coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue,
    riders AS total_registered_riders,
    active AS active_riders_last_30d,
    ((20000 * active + riders) // nullif(2 * riders, 0) * 0.01)::DECIMAL(5, 2) AS active_rider_engagement_ratio,
    (SELECT fleet_maintenance_health_index FROM fleet_summary) AS fleet_maintenance_health_index
FROM figures
