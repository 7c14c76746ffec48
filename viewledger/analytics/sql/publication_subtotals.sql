WITH {{playlist_videos}}
SELECT CASE grouping(playlist_id, published_year, published_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'playlist' ELSE 'total'
    END AS grain,
    playlist_id, published_year, published_month, count(*) AS video_count, sum(views)::BIGINT AS total_views
FROM playlist_videos GROUP BY ROLLUP (playlist_id, published_year, published_month) HAVING count(*) > 0
