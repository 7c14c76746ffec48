WITH {{playlist_videos}},
profiles AS (
    SELECT playlist_id, channel_name, subscriber FROM channel_data
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id ORDER BY inserted_date DESC, landed_at DESC, subscriber DESC, channel_name DESC
    ) = 1
)
SELECT playlist_id, channel_name, subscriber, count(video_id) AS video_count, sum(views)::BIGINT AS total_views,
    median(views) AS median_views,
    sum(likes) FILTER (views IS NOT NULL) / nullif(sum(views) FILTER (likes IS NOT NULL), 0) AS like_rate,
    sum(comments) FILTER (views IS NOT NULL) / nullif(sum(views) FILTER (comments IS NOT NULL), 0) AS comment_rate
FROM profiles FULL JOIN playlist_videos USING (playlist_id) GROUP BY 1, 2, 3
