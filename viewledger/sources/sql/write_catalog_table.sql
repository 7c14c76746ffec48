SELECT * EXCLUDE (landed_at) FROM channel_data
