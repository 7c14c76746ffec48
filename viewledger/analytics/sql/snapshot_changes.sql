WITH members AS (SELECT DISTINCT playlist_id, inserted_date AS day, video_id FROM video_details),
runs AS (
    SELECT playlist_id, day AS inserted_date, lag(day) OVER (PARTITION BY playlist_id ORDER BY day) AS previous_date
    FROM members GROUP BY playlist_id, day
)
SELECT playlist_id, inserted_date, video_id, previous_date,
    CASE WHEN max(day) < inserted_date THEN 'removed' WHEN min(day) < inserted_date THEN 'returned'
        ELSE 'added' END AS change_type
FROM runs JOIN members USING (playlist_id) WHERE day <= inserted_date AND previous_date IS NOT NULL
GROUP BY playlist_id, inserted_date, video_id, previous_date HAVING count(*) FILTER (day >= previous_date) = 1
