SELECT role_type, user_id, seen_email AS email, seen_phone AS phone
FROM current_users
JOIN masked_contacts ON true_email IS NOT DISTINCT FROM email AND true_phone IS NOT DISTINCT FROM phone
