SELECT login, wide.* REPLACE (
    if(sees_rider, customer_name, NULL) AS customer_name,
    if(sees_rider, contact.email, NULL) AS email,
    if(sees_rider, contact.phone, NULL) AS phone,
    if(sees_rider, region, NULL) AS region,
    if(sees_rider, user_city, NULL) AS user_city,
    if(sees_rider, kyc_status, NULL) AS kyc_status,
    if(sees_rider, is_student, NULL) AS is_student,
    if(sees_rider, corporate_id, NULL) AS corporate_id,
    if(role_type = 'OPS', 0, start_lat)::DECIMAL(10, 6) AS start_lat,
    if(role_type = 'OPS', 0, start_lon)::DECIMAL(10, 6) AS start_lon,
    if(sees_end, end_station_name, NULL) AS end_station_name,
    if(sees_end, end_city_zone, NULL) AS end_city_zone,
    gps.start_gps AS start_gps,
    gps.end_gps AS end_gps
)
FROM (
    SELECT
        login, role_type, rental_id,
        role_type <> 'OPS' OR region = mapped_region AS sees_rider,
        role_type <> 'OPS' OR end_city_zone = mapped_zone AS sees_end
    FROM rentals_for_zone JOIN user_role_mapping USING (login) JOIN rentals_full USING (rental_id)
)
JOIN rentals_full AS wide USING (rental_id)
JOIN mask_rental_gps AS gps USING (role_type, rental_id)
LEFT JOIN mask_user_contacts AS contact USING (role_type, user_id)
