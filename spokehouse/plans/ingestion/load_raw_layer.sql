WITH files AS (
    SELECT
        feed,
        EXISTS (FROM raw_row_ranks WHERE table_name = 'raw_' || feed AND _source_file = file_path) AS is_known,
        (SELECT count(*) FROM data_lines WHERE _source_file = file_path) AS lines,
        (SELECT count(*) FROM ingest_rejects WHERE _source_file = file_path) AS rejected
    FROM landing_inventory
    WHERE file_format = 'csv' OR (file_format = 'ndjson' AND feed = 'rentals')
)
SELECT *, rows_before + rows_loaded AS rows_after
FROM (
    SELECT
        'raw_' || feed AS table_name,
        count(*) FILTER (NOT is_known) AS files_loaded,
        count(*) FILTER (is_known) AS files_skipped,
        (SELECT row_count FROM raw_row_counts AS sizes WHERE sizes.table_name = 'raw_' || feed) AS rows_before,
        coalesce(sum(lines - rejected) FILTER (NOT is_known), 0)::BIGINT AS rows_loaded,
        coalesce(sum(rejected) FILTER (NOT is_known), 0)::BIGINT AS rows_rejected
    FROM field_layout
    LEFT JOIN files USING (feed)
    GROUP BY feed
)
