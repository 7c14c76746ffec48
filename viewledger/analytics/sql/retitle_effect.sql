WITH daily AS (
    SELECT video_id, inserted_date AS day, title, views FROM video_details WHERE title IS NOT NULL AND views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, day ORDER BY landed_at DESC, views DESC, title DESC) = 1
),
changes AS (
    SELECT video_id, day AS retitled_on, lag(day) OVER history AS last_old,
        lag(title) OVER history AS old_title, title AS new_title
    FROM daily WINDOW history AS (PARTITION BY video_id ORDER BY day) QUALIFY old_title <> new_title
),
paces AS (
    SELECT video_id, retitled_on, old_title, new_title, day >= retitled_on AS is_after,
        (arg_max(views, day) - arg_min(views, day)) / nullif(max(day) - min(day), 0) AS pace
    FROM changes JOIN daily USING (video_id) WHERE day BETWEEN last_old - 7 AND retitled_on + 7 GROUP BY ALL
)
SELECT video_id, retitled_on, old_title, new_title,
    max(pace) FILTER (NOT is_after) AS pace_before, max(pace) FILTER (is_after) AS pace_after,
    CASE WHEN pace_before > 0 THEN pace_after / pace_before END AS pace_ratio
FROM paces GROUP BY video_id, retitled_on, old_title, new_title
