WITH contents AS (
    SELECT _table AS table_name, _loaded_at, _source_file, _row_number,
        list_sort(list(DISTINCT field_name || '=' || trim(text, ' '))) AS content
    FROM delivered_values
    GROUP BY ALL
),
compared AS (
    SELECT
        table_name, _loaded_at, copies, is_valid_record, content,
        (ranks.natural_key <> '') IS TRUE AS has_key,
        has_key AND ranks.age_in_load = 1 AS represents,
        lag(content) OVER (PARTITION BY table_name, ranks.natural_key, ranks.age_in_load ORDER BY _loaded_at) AS earlier
    FROM raw_row_ranks AS ranks
    JOIN checked_rows USING (table_name, _loaded_at, _source_file, _row_number)
    LEFT JOIN contents USING (table_name, _loaded_at, _source_file, _row_number)
)
SELECT
    table_name,
    _loaded_at,
    sum(copies)::BIGINT AS total_rows,
    sum(if(has_key, 0, copies))::BIGINT AS blank_key_rows,
    sum(if(has_key, copies - represents::INT, 0))::BIGINT AS surplus_rows,
    count(*) FILTER (represents AND earlier IS NULL) AS new_keys,
    count(*) FILTER (represents AND earlier <> content) AS changed_keys,
    count(*) FILTER (represents AND earlier = content) AS unchanged_keys,
    count(*) FILTER (represents AND NOT is_valid_record) AS invalid_keys
FROM compared
GROUP BY ALL
