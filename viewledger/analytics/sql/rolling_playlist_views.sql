WITH readings AS (SELECT playlist_id, video_id, inserted_date, max(views) AS views FROM video_details GROUP BY ALL),
daily AS (
    SELECT today.playlist_id, today.inserted_date,
        coalesce(sum(today.views - earlier.views) FILTER (today.inserted_date - earlier.inserted_date <= 7),
            0)::BIGINT AS views_gained
    FROM readings today ASOF LEFT JOIN (FROM readings WHERE views IS NOT NULL) earlier
        ON today.playlist_id = earlier.playlist_id AND today.video_id = earlier.video_id
            AND today.inserted_date > earlier.inserted_date
    GROUP BY ALL
)
SELECT *,
    (sum(views_gained) OVER (PARTITION BY playlist_id ORDER BY inserted_date RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS views_gained_7d,
    (sum(views_gained) OVER (PARTITION BY playlist_id, last_day(inserted_date) ORDER BY inserted_date))::BIGINT
        AS views_gained_mtd
FROM daily
