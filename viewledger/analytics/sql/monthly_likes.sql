WITH {{playlist_videos}},
months AS (
    SELECT playlist_id, unnest(list_append(range(202402, 202413), 202501))::INT AS month
    FROM video_details GROUP BY playlist_id
)
SELECT playlist_id, month AS published_month, count(*) FILTER (video.published_month = month) AS video_count,
    coalesce(sum(likes) FILTER (video.published_month = month), 0)::BIGINT AS total_likes,
    coalesce(sum(likes) FILTER (video.published_month = month - 100), 0)::BIGINT AS likes_year_before,
    100 * (total_likes - likes_year_before) / nullif(likes_year_before, 0) AS change_pct
FROM months JOIN playlist_videos video USING (playlist_id) GROUP BY playlist_id, month
