SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count
FROM (SELECT 'raw_' || feed AS table_name FROM field_layout)
LEFT JOIN raw_row_ranks USING (table_name)
GROUP BY table_name
