-- The values are the published wording of the rules, in catalog order.
SELECT
    * EXCLUDE (flag),
    ((20000 * hit_count + total_rentals) // nullif(2 * total_rentals, 0) * 0.01)::DECIMAL(5, 2) AS hit_rate_pct
FROM (
    SELECT *, (SELECT count(*) FROM facts) AS total_rentals
    FROM (VALUES
        ('flag_ultra_short_trip', 'RULE_01', 'Ultra-Short Trip',
            'duration_sec < 60 seconds', 'Abuse, accidental unlock, theft risk'),
        ('flag_gps_mismatch', 'RULE_02', 'GPS Mismatch',
            'GPS-derived distance vs reported distance > 20%', 'Telemetry manipulation, GPS spoofing'),
        ('flag_zero_battery_ebike', 'RULE_03', 'E-bike Zero Battery',
            'bike_type = EBIKE AND battery_level = 0', 'Unreported usage, sensor failure, theft'),
        ('flag_unrealistic_speed', 'RULE_04', 'Unrealistic Speed',
            'speed_kmh > 50 (derived from distance / duration)', 'Data manipulation, motor tampering'),
        ('flag_device_reuse', 'RULE_05', 'Device Reuse Across Accounts',
            'Same device_info used by multiple user_ids within 24 hours', 'Shared device abuse, account farming'),
        ('flag_outside_geofence', 'RULE_06', 'Outside Station Geofence',
            'start_gps > ~500m from any known station', 'Unauthorized pickup, station bypass')
    ) AS rules (flag, rule_id, rule_name, rule_definition, use_case)
    LEFT JOIN (
        UNPIVOT (SELECT sum(COLUMNS('^flag_')::INT)::BIGINT FROM facts) ON COLUMNS(*) INTO NAME flag VALUE hit_count
    ) USING (flag)
)
