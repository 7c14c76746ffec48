SELECT * EXCLUDE (landed_at) FROM channel_data
QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY playlist_id)
