WITH {{current_files}},
{{sound_videos}},
landed AS (SELECT playlist_id, inserted_date, count(*) AS n, sum(views) AS views FROM sound_videos GROUP BY ALL),
known AS (SELECT playlist_id, inserted_date, count(*) AS n, sum(views) AS views FROM video_details GROUP BY ALL)
SELECT playlist_id, inserted_date,
    CASE WHEN known.n IS NULL THEN 'inserted' WHEN landed.n IS NULL THEN 'kept' ELSE 'replaced' END AS action,
    coalesce(landed.n, known.n) AS row_count, if(landed.n IS NULL, known.views, landed.views)::BIGINT AS total_views
FROM landed FULL JOIN known USING (playlist_id, inserted_date)
