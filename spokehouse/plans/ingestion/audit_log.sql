SELECT
    row_number() OVER (ORDER BY _loaded_at, table_name) AS log_id,
    'LOAD' AS operation,
    table_name AS target_table,
    (sum(sum(copies)) OVER (PARTITION BY table_name ORDER BY _loaded_at))::BIGINT AS rows_affected,
    'SUCCESS' AS status,
    NULL::TEXT AS error_message,
    'loader' AS executed_by,
    'MANAGER' AS executed_role,
    _loaded_at AS executed_at
FROM raw_row_ranks
GROUP BY table_name, _loaded_at
