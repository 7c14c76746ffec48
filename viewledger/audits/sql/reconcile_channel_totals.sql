WITH reported AS (
    SELECT playlist_id, inserted_date, max(videos) AS reported_videos, max(views) AS reported_views FROM channel_data
    GROUP BY ALL
),
fetched AS (SELECT playlist_id, inserted_date, video_id, max(views) AS views FROM video_details GROUP BY ALL)
SELECT playlist_id, inserted_date, reported_videos, reported_views,
    count(video_id) AS counted_videos, coalesce(sum(views), 0)::BIGINT AS counted_views,
    reported_videos - counted_videos AS videos_diff, reported_views - counted_views AS views_diff
FROM reported FULL JOIN fetched USING (playlist_id, inserted_date) GROUP BY 1, 2, 3, 4
