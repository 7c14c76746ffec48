WITH ids AS (
    SELECT inserted_date, video_id, count(*) AS copies, count(DISTINCT playlist_id) AS homes,
        count(DISTINCT (title, published_date, views, likes, favorite, comments)) AS variants
    FROM video_details GROUP BY ALL
)
SELECT inserted_date, count(*) AS row_count, count(DISTINCT video_id) AS videos,
    count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT video_id) FILTER (copies > 1) AS repeated_videos,
    count(DISTINCT video_id) FILTER (variants > 1) AS conflicting_videos,
    count(DISTINCT video_id) FILTER (homes > 1) AS shared_videos,
    count(*) - count(views) AS null_views, count(*) - count(likes) AS null_likes,
        count(*) - count(comments) AS null_comments,
    count(*) FILTER (published_date IS NULL OR published_date > inserted_date) AS bad_dates
FROM video_details JOIN ids USING (inserted_date, video_id) GROUP BY inserted_date
