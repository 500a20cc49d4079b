SELECT
    feed, _source_file, _row_number,
    if(cells IS NULL, 'BAD_JSON', 'TOO_WIDE') AS reason,
    names[overflow] AS field_name,
    length(cells[overflow])::INT AS value_length,
    line_text
FROM data_lines
WHERE cells IS NULL OR overflow IS NOT NULL
