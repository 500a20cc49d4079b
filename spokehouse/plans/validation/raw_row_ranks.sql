-- Every different raw row, with its copies, its rank among its key's rows from the newest, and the same per load.
SELECT
    *,
    row_number() OVER (PARTITION BY table_name, natural_key ORDER BY _loaded_at DESC, place DESC) AS age,
    row_number() OVER (PARTITION BY table_name, natural_key, _loaded_at ORDER BY place DESC) AS age_in_load
FROM (
    SELECT
        table_name, trim(id, ' ') AS natural_key, _loaded_at, _source_file, _row_number, count(*) AS copies,
        (contains(_source_file, 'incremental/'), _source_file, _row_number) AS place
    FROM (
        SELECT 'raw_stations' AS table_name, station_id AS id, _loaded_at, _source_file, _row_number FROM raw_stations
        UNION ALL SELECT 'raw_bikes', bike_id, _loaded_at, _source_file, _row_number FROM raw_bikes
        UNION ALL SELECT 'raw_users', user_id, _loaded_at, _source_file, _row_number FROM raw_users
        UNION ALL SELECT 'raw_rentals', rental_id, _loaded_at, _source_file, _row_number FROM raw_rentals
    )
    GROUP BY ALL
)
