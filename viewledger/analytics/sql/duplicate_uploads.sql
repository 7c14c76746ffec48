WITH titled AS (
    SELECT playlist_id, video_id, last(title ORDER BY inserted_date, landed_at, title) AS title,
        last(views ORDER BY inserted_date, landed_at, title, views NULLS FIRST) AS views,
        min(published_date) AS published
    FROM video_details WHERE title IS NOT NULL GROUP BY playlist_id, video_id
)
SELECT playlist_id, video_id, title, first(video_id) OVER alike AS original_id,
    (published - first(published) OVER alike)::INT AS days_after_original, views, first(views) OVER alike AS original_views
FROM (SELECT *, trim(regexp_replace(lower(title), '\s+', ' ', 'g'), ' ') AS wording FROM titled) WHERE wording <> ''
WINDOW alike AS (PARTITION BY playlist_id, wording ORDER BY published NULLS LAST, video_id)
QUALIFY video_id <> original_id
