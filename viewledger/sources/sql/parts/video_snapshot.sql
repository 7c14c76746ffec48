{{channel_snapshot}},
{{playlist_pages}},
{{video_items}},
details AS (
    SELECT * FROM video_items WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, inserted_date ORDER BY response_id DESC, item_no DESC) = 1
),
video_snapshot AS (
    SELECT DISTINCT playlist_id, inserted_date, video_id, title, published_date, views, likes, favorite, comments
    FROM listing SEMI JOIN channel_items USING (playlist_id, inserted_date) JOIN details USING (video_id, inserted_date)
)
