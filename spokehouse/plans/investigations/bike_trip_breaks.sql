SELECT
    rental_id,
    bike_id,
    lag(rental_id) OVER rides AS previous_rental_id,
    start_time,
    start_station_id,
    lag(end_station_id) OVER rides AS previous_end_station_id,
    date_diff('second', date_trunc('second', lag(end_time) OVER rides), date_trunc('second', start_time)) AS gap_sec,
    (start_time < lag(end_time) OVER rides) IS TRUE AS is_overlap,
    (nullif(start_station_id, '') <> nullif(previous_end_station_id, '')) IS TRUE AS is_moved
FROM trips
WHERE bike_id <> '' AND start_time IS NOT NULL
WINDOW rides AS (PARTITION BY bike_id ORDER BY start_time, rental_id)
QUALIFY is_overlap OR is_moved
