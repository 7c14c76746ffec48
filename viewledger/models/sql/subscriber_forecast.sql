WITH daily AS (
    SELECT playlist_id, inserted_date - DATE '2025-01-31' AS day, max(subscriber) AS level FROM channel_data
    WHERE subscriber IS NOT NULL AND inserted_date BETWEEN DATE '2025-01-04' AND DATE '2025-01-31' GROUP BY ALL
),
lines AS (
    SELECT playlist_id, count(*) AS points, avg(day) AS mean_day, avg(level) AS mean_level,
        (count(*) * sum(day * level) - sum(day) * sum(level)) / (count(*) * sum(day * day) - sum(day) * sum(day))
            AS slope
    FROM daily GROUP BY playlist_id HAVING count(*) >= 3
)
SELECT playlist_id, points, mean_level - slope * mean_day AS fitted_subscribers,
    mean_level + slope * (30 - mean_day) AS forecast_subscribers
FROM lines
