SELECT video_id, inserted_date, max(views) OVER (PARTITION BY video_id, inserted_date) AS views, playlist_id
FROM video_details
