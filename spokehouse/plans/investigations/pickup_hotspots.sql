WITH RECURSIVE pickups AS (
    SELECT user_id, pickup_lat, pickup_lon, [floor(pickup_lat * 1000), floor(pickup_lon * 1000)]::INT[] AS cell
    FROM facts
    WHERE flag_outside_geofence AND abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180
),
dense AS (SELECT cell FROM pickups GROUP BY cell HAVING count(*) >= 2),
reached AS (
    SELECT cell, cell AS other FROM dense
    UNION SELECT reached.cell, dense.cell
    FROM reached JOIN dense ON abs(dense.cell[1] - other[1]) <= 1 AND abs(dense.cell[2] - other[2]) <= 1
)
SELECT
    area[1] AS cell_lat,
    area[2] AS cell_lon,
    count(DISTINCT cell) AS cells,
    count(*) AS rentals,
    count(DISTINCT nullif(user_id, '')) AS riders,
    (sign(sum(pickup_lat)) * (((2000000 * abs(sum(pickup_lat)))::BIGINT + rentals) // (2 * rentals)) * 0.000001)
        ::DECIMAL(10, 6) AS centre_lat,
    (sign(sum(pickup_lon)) * (((2000000 * abs(sum(pickup_lon)))::BIGINT + rentals) // (2 * rentals)) * 0.000001)
        ::DECIMAL(10, 6) AS centre_lon
FROM pickups
JOIN (SELECT cell, min(other) AS area FROM reached GROUP BY cell) USING (cell)
GROUP BY area
