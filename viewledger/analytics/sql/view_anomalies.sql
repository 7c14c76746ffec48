WITH {{video_gains}},
paced AS (
    SELECT *, CASE WHEN count(*) OVER week_before >= 3 THEN median(views_gained) OVER week_before END AS usual_gain
    FROM gains
    WINDOW week_before AS (
        PARTITION BY video_id
        ORDER BY inserted_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT video_id, inserted_date, if(views_gained < 0, 'drop', 'spike') AS anomaly, views_gained, usual_gain
FROM paced WHERE views_gained < 0 OR (views_gained >= 100 AND views_gained > 5 * usual_gain)
