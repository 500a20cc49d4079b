-- Every non-null field value of every raw row, copies included.
UNPIVOT (
    SELECT 'raw_stations' AS _table, * FROM raw_stations
    UNION ALL BY NAME SELECT 'raw_bikes' AS _table, * FROM raw_bikes
    UNION ALL BY NAME SELECT 'raw_users' AS _table, * FROM raw_users
    UNION ALL BY NAME SELECT 'raw_rentals' AS _table, * FROM raw_rentals
) ON COLUMNS('^[a-z]') INTO NAME field_name VALUE text
