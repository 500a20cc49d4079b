SELECT
    file_path,
    split_part(file_path, '/', 1) AS feed,
    CASE regexp_extract(file_path, '\.(csv|json|ndjson)(\.gz)?$', 1)
        WHEN 'csv' THEN 'csv' WHEN '' THEN 'other' ELSE 'ndjson'
    END AS file_format,
    contains(file_path, 'incremental/') AS is_incremental,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS content_bytes,
    max(landed_at) AS modified_at,
    file_path IN (SELECT _source_file FROM raw_row_ranks) AS is_loaded
FROM landed_lines
GROUP BY file_path
