WITH ending AS (
    SELECT playlist_id, video_id, max(views) AS views, min(published_date) AS published
    FROM video_details WHERE inserted_date = DATE '2025-01-31' GROUP BY ALL
),
starting AS (
    SELECT playlist_id, video_id, max(views) AS base
    FROM video_details WHERE inserted_date = DATE '2025-01-24' GROUP BY ALL
),
gains AS (
    SELECT playlist_id, video_id, views,
        views - coalesce(base, CASE WHEN published >= DATE '2025-01-24' THEN 0 END) AS views_gained
    FROM ending LEFT JOIN starting USING (playlist_id, video_id)
)
SELECT *, (dense_rank() OVER (PARTITION BY playlist_id ORDER BY views_gained DESC))::INT AS gain_rank
FROM gains WHERE views_gained > 0 QUALIFY gain_rank <= 10
