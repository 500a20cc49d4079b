SELECT
    table_name, natural_key, arg_min(COLUMNS('^_'), age),
    sum(copies)::BIGINT AS raw_rows,
    min(ranks._loaded_at) AS first_loaded_at
FROM raw_row_ranks AS ranks
WHERE natural_key <> ''
GROUP BY table_name, natural_key
