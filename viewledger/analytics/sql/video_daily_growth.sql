WITH daily AS (
    SELECT video_id, inserted_date, max(views) AS views, max(likes) AS likes, max(comments) AS comments
    FROM video_details GROUP BY ALL
)
SELECT today.video_id, today.inserted_date, earlier.inserted_date AS previous_date, today.views,
    today.views - earlier.views AS views_gained, today.likes - earlier.likes AS likes_gained,
    today.comments - earlier.comments AS comments_gained,
        views_gained / (today.inserted_date - previous_date) AS views_per_day
FROM daily today ASOF LEFT JOIN daily earlier ON today.video_id = earlier.video_id
    AND today.inserted_date > earlier.inserted_date
