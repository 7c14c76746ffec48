SELECT playlist_id, inserted_date, video_id, views FROM video_details
QUALIFY views IS NOT DISTINCT FROM max(views) OVER (PARTITION BY playlist_id, inserted_date)
