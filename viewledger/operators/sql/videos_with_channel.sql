SELECT playlist_id, inserted_date, video_id, video.views, channel_name
FROM video_details video LEFT JOIN channel_data USING (playlist_id, inserted_date)
