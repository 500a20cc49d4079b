SELECT * EXCLUDE (_loaded_at) FROM landed_users
