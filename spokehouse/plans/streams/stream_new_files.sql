SELECT
    'raw_' || feed AS table_name,
    _source_file,
    count(*) AS rows_loaded,
    count(*) - count(cells[1]) AS null_keys,
    max(_row_number) AS last_row_number
FROM data_lines
WHERE cells IS NOT NULL AND overflow IS NULL
GROUP BY ALL
