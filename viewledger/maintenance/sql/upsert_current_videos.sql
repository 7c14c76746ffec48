SELECT video_id, playlist_id, title, published_date, views, likes, favorite, comments, inserted_date, landed_at,
    min(inserted_date) OVER (PARTITION BY video_id) AS first_seen
FROM video_details
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY inserted_date DESC, landed_at DESC, views DESC, likes DESC, favorite DESC, comments DESC,
        playlist_id DESC, title DESC, published_date DESC
) = 1
