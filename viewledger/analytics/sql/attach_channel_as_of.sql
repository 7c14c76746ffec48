WITH chosen AS (
    FROM channel_data
    QUALIFY row_number() OVER (PARTITION BY playlist_id, inserted_date
        ORDER BY landed_at DESC, subscriber DESC, channel_name DESC) = 1
)
SELECT video.playlist_id, video_id, video.inserted_date, video.views, channel_name, subscriber,
    chosen.inserted_date AS channel_date
FROM video_details video
ASOF LEFT JOIN chosen ON video.playlist_id = chosen.playlist_id AND video.inserted_date >= chosen.inserted_date
