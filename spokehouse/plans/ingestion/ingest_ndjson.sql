SELECT * EXCLUDE (_loaded_at) FROM landed_rentals WHERE regexp_matches(_source_file, 'json(\.gz)?$')
