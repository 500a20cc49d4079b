WITH per_key AS (
    SELECT
        table_name,
        arg_min_null(if(is_valid_record, tracked, NULL), age) FILTER (_loaded_at < TIMESTAMP '2025-02-15') AS early,
        arg_min_null(if(is_valid_record, tracked, NULL), age) AS final
    FROM tracked_values
    WHERE id <> ''
    GROUP BY table_name, id
)
SELECT
    table_name,
    count(coalesce(early, final)) + count(*) FILTER (list_bool_or([p[1] <> p[2] FOR p IN list_zip(early, final)]))
        AS total_rows,
    count(coalesce(early, final)) AS current_rows
FROM (SELECT unnest(['dim_stations', 'dim_bikes', 'dim_users', 'fact_rentals']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
