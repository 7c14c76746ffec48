WITH marks AS (
    SELECT day, least(
        greatest((SELECT max(inserted_date) FROM channel_data WHERE landed_at < day), DATE '2020-01-01'),
        greatest((SELECT max(inserted_date) FROM video_details WHERE landed_at < day), DATE '2020-01-01')
    ) AS mark
    FROM (SELECT DISTINCT landed_at::DATE AS day FROM video_details)
)
SELECT playlist_id, inserted_date, count(*) FILTER (inserted_date <= mark) AS missed_rows, count(*) AS total_rows,
    (max(day - inserted_date) FILTER (inserted_date <= mark))::INT AS days_late
FROM video_details JOIN marks ON day = landed_at::DATE WHERE inserted_date > DATE '2020-01-01'
GROUP BY playlist_id, inserted_date HAVING missed_rows > 0
