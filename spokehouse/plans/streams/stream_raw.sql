SELECT
    table_name, _loaded_at, _source_file,
    sum(copies)::BIGINT AS rows_delivered,
    count(DISTINCT _row_number) AS distinct_row_numbers,
    max(_row_number) AS last_row_number
FROM raw_row_ranks
GROUP BY ALL
