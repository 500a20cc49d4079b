-- Each feed's fields in delivery order, with their greatest lengths.
SELECT feed, map_keys(layout) AS names, map_values(layout) AS widths
FROM (VALUES
    ('stations', MAP {
        'station_id': 50, 'station_name': 200, 'latitude': 30, 'longitude': 30, 'capacity': 20,
        'neighborhood': 200, 'city_zone': 100, 'install_date': 30, 'status': 30
    }),
    ('bikes', MAP {
        'bike_id': 50, 'bike_type': 30, 'status': 30, 'purchase_date': 30, 'last_service_date': 30,
        'odometer_km': 30, 'battery_level': 20, 'firmware_version': 50
    }),
    ('users', MAP {
        'user_id': 50, 'customer_name': 200, 'dob': 30, 'gender': 20, 'email': 255, 'phone': 30, 'address': 500,
        'city': 100, 'state': 100, 'region': 100, 'kyc_status': 30, 'registration_date': 30, 'is_student': 10,
        'corporate_id': 50
    }),
    ('rentals', MAP {
        'rental_id': 50, 'user_id': 50, 'bike_id': 50, 'start_station_id': 50, 'end_station_id': 50,
        'start_time': 50, 'end_time': 50, 'duration_sec': 20, 'distance_km': 20, 'price': 20, 'plan_type': 50,
        'channel': 30, 'device_info': 200, 'start_gps': 100, 'end_gps': 100, 'is_flagged': 10
    })
) AS layouts (feed, layout)
