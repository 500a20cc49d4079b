-- Surrogate keys are handed out batch by batch, and in key and time order within a batch.
SELECT
    table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY valid_from >= TIMESTAMP '2025-02-15', natural_key, valid_from)
        AS surrogate_key,
    natural_key, status, valid_from, valid_to, is_current, _source_file
FROM (
    SELECT 'dim_stations' AS table_name, station_id AS natural_key, * FROM dim_stations
    UNION ALL BY NAME SELECT 'dim_bikes' AS table_name, bike_id AS natural_key, * FROM dim_bikes
    UNION ALL BY NAME SELECT 'dim_users' AS table_name, user_id AS natural_key, kyc_status AS status, * FROM dim_users
)
