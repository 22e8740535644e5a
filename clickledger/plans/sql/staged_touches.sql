SELECT * EXCLUDE (loaded_at) FROM touches
