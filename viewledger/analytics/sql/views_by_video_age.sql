WITH {{video_gains}},
births AS (SELECT video_id, min(published_date) AS published FROM video_details GROUP BY video_id)
SELECT ((inserted_date - published) // 7)::INT AS age_weeks, count(*) AS video_days, count(DISTINCT video_id) AS videos,
    avg(views_gained) AS mean_gain, median(views_gained) AS median_gain
FROM gains JOIN births USING (video_id) WHERE inserted_date >= published GROUP BY ALL
