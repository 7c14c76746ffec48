WITH {{video_gains}},
spans AS (
    SELECT *, lead(inserted_date) OVER history - inserted_date AS gap, lead(views) OVER history AS next_views
    FROM video_readings WINDOW history AS (PARTITION BY video_id ORDER BY inserted_date)
)
SELECT video_id, inserted_date AS series_date, views::DOUBLE AS views, false AS filled FROM video_readings
UNION ALL
SELECT video_id, inserted_date + step::INT, views + (next_views - views) * step / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM spans WHERE gap BETWEEN 2 AND 14)
