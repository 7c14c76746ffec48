SELECT *, avg(views) OVER snapshot AS average_views,
    (dense_rank() OVER (PARTITION BY playlist_id, inserted_date ORDER BY views DESC))::INT AS views_rank
FROM (
    SELECT playlist_id, inserted_date, video_id, max(views) AS views
    FROM video_details WHERE views IS NOT NULL GROUP BY ALL
)
WINDOW snapshot AS (PARTITION BY playlist_id, inserted_date)
QUALIFY views::HUGEINT * count(*) OVER snapshot > sum(views) OVER snapshot
