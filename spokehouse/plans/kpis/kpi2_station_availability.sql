-- Utilization is the fraction `ridden` / `offered` in hundredths of a percent, rounded in whole numbers.
SELECT
    * EXCLUDE (ridden, offered),
    (sign(ridden * offered) * ((2 * abs(ridden) + abs(offered)) // (2 * abs(offered)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS estimated_utilization_pct,
    if(estimated_utilization_pct > 100, 0, 100 - estimated_utilization_pct)::DECIMAL(18, 2)
        AS station_availability_score,
    if(estimated_utilization_pct > 80, 'REBALANCE_NEEDED', if(estimated_utilization_pct > 60, 'MONITOR', 'HEALTHY'))
        AS availability_status
FROM (
    SELECT
        station_id, station_name, city_zone, neighborhood, capacity,
        count(rental_id) AS total_rentals,
        avg(duration_min) AS avg_rental_duration_min,
        sum((duration_min * 100)::BIGINT) * count(rental_id) * 100 AS ridden,
        nullif(count(duration_min) * capacity * 1440, 0) AS offered
    FROM current_stations
    LEFT JOIN trips ON start_station_id = station_id
    GROUP BY station_id, station_name, city_zone, neighborhood, capacity
)
