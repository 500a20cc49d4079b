-- Every position text of a valid rental, with what each role sees of it.
SELECT
    position,
    unnest(['MANAGER', 'ANALYST', 'OPS']) AS role_type,
    unnest([
        position,
        TRY_CAST(lat.numeral AS DECIMAL(12, 2)) || ',' || TRY_CAST(lon.numeral AS DECIMAL(12, 2)),
        '0.000000,0.000000'
    ]) AS seen
FROM (SELECT DISTINCT unnest([start_gps, end_gps]) AS position FROM trips)
LEFT JOIN delivered_numbers AS lat ON lat.text = split_part(position, ',', 1)
LEFT JOIN delivered_numbers AS lon ON lon.text = split_part(position, ',', 2)
