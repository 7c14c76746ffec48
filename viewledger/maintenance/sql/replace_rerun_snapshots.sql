SELECT playlist_id, inserted_date, video_id, title, published_date, views, likes, favorite, comments, landed_at
FROM (FROM video_details QUALIFY landed_at = max(landed_at) OVER (PARTITION BY playlist_id, inserted_date))
QUALIFY row_number() OVER (
    PARTITION BY playlist_id, inserted_date, video_id
    ORDER BY views DESC, likes DESC, favorite DESC, comments DESC, title DESC, published_date DESC
) = 1
