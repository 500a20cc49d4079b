-- The numbered data lines of the readable files, split into `cells`. `overflow` is the first cell that is too wide.
WITH numbered AS (
    SELECT
        split_part(file_path, '/', 1) AS feed,
        regexp_matches(file_path, '\.csv(\.gz)?$') AS is_csv,
        line_text,
        file_path AS _source_file,
        row_number() OVER (PARTITION BY file_path ORDER BY line_number) - is_csv::INT AS _row_number,
        if(NOT is_csv AND json_valid(line_text), line_text, NULL) AS record
    FROM landed_lines
    WHERE trim(line_text, ' ') <> '' AND regexp_matches(file_path, '(\.csv|^rentals/.*\.(nd)?json)(\.gz)?$')
)
SELECT
    *,
    CASE
        WHEN is_csv THEN [
            if(cell IN ('', 'NULL', 'null', 'N/A', 'NA'), NULL, cell)
            FOR cell IN [
                if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece)
                FOR piece IN regexp_extract_all(line_text || ',', '\s*("(?:[^"]|"")*"|[^,]*?)\s*,', 1)
            ]
        ]
        WHEN record IS NOT NULL THEN [
            if(json_type(record, name) = 'DOUBLE', regexp_replace(record ->> name, '\.0$', ''), record ->> name)
            FOR name IN names
        ]
    END AS cells,
    list_position([length(pair[1]) > pair[2] FOR pair IN list_zip(cells, widths)], true) AS overflow
FROM numbered
JOIN field_layout USING (feed)
WHERE _row_number > 0
