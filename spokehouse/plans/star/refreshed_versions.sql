-- The dimension versions after a run on 2025-02-15 over the loads before 2025-02-14, and one on 2025-03-01 over all.
WITH per_key AS (
    SELECT
        table_name,
        id,
        arg_min_null(if(is_valid_record, tracked, NULL), age) FILTER (_loaded_at < TIMESTAMP '2025-02-14') AS early,
        arg_min_null(if(is_valid_record, tracked, NULL), age) AS final
    FROM tracked_values
    WHERE id <> '' AND table_name LIKE 'dim%'
    GROUP BY table_name, id
)
SELECT table_name, id, TIMESTAMP '2025-02-15' AS valid_from FROM per_key WHERE early IS NOT NULL
UNION ALL
SELECT table_name, id, TIMESTAMP '2025-03-01'
FROM per_key
WHERE final IS NOT NULL AND (early IS NULL OR list_bool_or([p[1] <> p[2] FOR p IN list_zip(early, final)]))
