-- Each valid rental as a departure and an arrival.
SELECT
    unnest([start_station_id, end_station_id]) AS station_id,
    unnest([start_time, end_time]) AS moment,
    unnest([-1, 1]) AS change
FROM trips
