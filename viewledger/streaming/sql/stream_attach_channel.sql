SELECT video.playlist_id, video.inserted_date, video_id, video.views, channel_name, subscriber,
    channel.playlist_id IS NOT NULL AS matched
FROM video_details video LEFT JOIN channel_data channel
    ON channel.playlist_id = video.playlist_id AND channel.inserted_date = video.inserted_date
    AND channel.landed_at BETWEEN video.landed_at - INTERVAL 24 HOURS AND video.landed_at + INTERVAL 24 HOURS
