SELECT login, version.* EXCLUDE (sk_user, _source_file) REPLACE (seen_email AS email, seen_phone AS phone)
FROM dim_users AS version
JOIN masked_contacts ON true_email IS NOT DISTINCT FROM email AND true_phone IS NOT DISTINCT FROM phone
JOIN user_role_mapping USING (role_type)
WHERE role_type <> 'OPS' OR region = mapped_region
