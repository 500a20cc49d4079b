SELECT
    table_name,
    CASE
        WHEN coalesce(checked_rows.natural_key, '') = '' THEN 'BLANK_KEY'
        WHEN checked_rows.age > 1 OR copy > 0 THEN 'SUPERSEDED'
        ELSE coalesce(validation_errors, 'VALID')
    END AS outcome,
    count(*) AS row_count
FROM checked_rows
JOIN (SELECT *, unnest(range(copies)) AS copy FROM raw_row_ranks)
    USING (table_name, _loaded_at, _source_file, _row_number)
GROUP BY ALL
