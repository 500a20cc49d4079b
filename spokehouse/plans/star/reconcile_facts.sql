-- A surrogate key is out of date exactly if its id got a version after the fact was last written.
WITH latest AS (
    SELECT table_name, id, max(valid_from) AS since FROM refreshed_versions GROUP BY ALL
),
compared AS (
    SELECT
        rental_id,
        CASE WHEN due.rental_id IS NULL THEN 'STALE' WHEN kept.rental_id IS NULL THEN 'MISSING' ELSE 'DIFFERENT' END
            AS finding,
        if(finding = 'DIFFERENT', concat_ws(
            ',',
            if(rider.since > kept._updated_at, 'sk_user', NULL),
            if(bike.since > kept._updated_at, 'sk_bike_start', NULL),
            if(origin.since > kept._updated_at, 'sk_start_station', NULL),
            if(goal.since > kept._updated_at, 'sk_end_station', NULL),
            if(kept.flag_zero_battery_ebike <> due.flag_zero_battery_ebike, 'flag_zero_battery_ebike', NULL),
            if(kept.flag_outside_geofence <> due.flag_outside_geofence, 'flag_outside_geofence', NULL),
            if(kept.anomaly_score <> due.anomaly_score, 'anomaly_score', NULL),
            if(kept.is_high_risk <> due.is_high_risk, 'is_high_risk', NULL)
        ), NULL) AS differing_columns,
        kept.price AS stored_price,
        due.price AS expected_price,
        kept.anomaly_score AS stored_score,
        due.anomaly_score AS expected_score
    FROM refresh_star_schema AS kept
    FULL JOIN facts AS due USING (rental_id)
    LEFT JOIN latest AS rider ON rider.table_name = 'dim_users' AND rider.id = kept.user_id
    LEFT JOIN latest AS bike ON bike.table_name = 'dim_bikes' AND bike.id = kept.bike_id
    LEFT JOIN latest AS origin ON origin.table_name = 'dim_stations' AND origin.id = kept.start_station_id
    LEFT JOIN latest AS goal ON goal.table_name = 'dim_stations' AND goal.id = kept.end_station_id
)
SELECT * FROM compared WHERE differing_columns IS DISTINCT FROM ''
