WITH dated AS (
    SELECT playlist_id, video_id, min(published_date) AS day FROM video_details WHERE published_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT playlist_id, day, count(*) AS published, day - lag(day) OVER in_order - 1 AS pause,
        day - (row_number() OVER in_order)::INT AS island
    FROM dated GROUP BY playlist_id, day WINDOW in_order AS (PARTITION BY playlist_id ORDER BY day)
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id, island) AS streak,
        sum(published) OVER (PARTITION BY playlist_id, isodow(day)) AS on_weekday
    FROM days
)
SELECT playlist_id, sum(published)::BIGINT AS videos, count(*) AS active_days, max(day) AS last_published,
    max(streak)::INT AS longest_streak, coalesce(max(pause), 0)::INT AS longest_pause,
    first(isodow(day) ORDER BY on_weekday DESC, isodow(day))::INT AS busiest_weekday
FROM measured GROUP BY playlist_id
