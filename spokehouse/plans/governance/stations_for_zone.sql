SELECT login, version.* EXCLUDE (sk_station, _source_file) REPLACE (
    if(role_type = 'OPS', 0, latitude)::DECIMAL(10, 6) AS latitude,
    if(role_type = 'OPS', 0, longitude)::DECIMAL(10, 6) AS longitude
)
FROM user_role_mapping
JOIN dim_stations AS version ON role_type IN ('MANAGER', 'ANALYST') OR (role_type = 'OPS' AND city_zone = mapped_zone)
