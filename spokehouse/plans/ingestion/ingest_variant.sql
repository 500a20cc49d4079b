SELECT
    _source_file, _row_number, record AS payload,
    if(json_type(record) IN ('OBJECT', 'ARRAY'), lower(json_type(record)), 'scalar') AS json_kind,
    if(
        json_kind = 'object',
        coalesce(array_to_string(list_sort([member FOR member IN json_keys(record) IF member NOT IN names]), ','), ''),
        NULL
    ) AS extra_members,
    if(json_type(record, '$.app.version') = 'VARCHAR', record ->> '$.app.version', NULL) AS app_version
FROM data_lines
WHERE record IS NOT NULL
