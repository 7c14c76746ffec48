WITH {{newest_run}},
names AS (
    SELECT playlist_id, first(channel_name ORDER BY landed_at DESC, channel_name DESC) AS channel_name
    FROM newest_channels GROUP BY playlist_id
)
SELECT playlist_id, inserted_date, video_id, views, channel_name FROM video_details LEFT JOIN names USING (playlist_id)
