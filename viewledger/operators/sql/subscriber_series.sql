SELECT channel_name, inserted_date, playlist_id, subscriber FROM channel_data ORDER BY ALL NULLS FIRST
