WITH fetched AS (
    SELECT playlist_id FROM channel_data WHERE inserted_date >= '2025-01-29'
    UNION SELECT playlist_id FROM video_details WHERE inserted_date >= '2025-01-29'
),
videos AS (SELECT *, playlist_id IN (FROM fetched) AS kept FROM video_details),
stored AS (
    SELECT 'channel_data' AS table_name, inserted_date, views, playlist_id IN (FROM fetched) AS kept FROM channel_data
    UNION ALL SELECT 'video_details', inserted_date, NULL, kept FROM videos
    UNION ALL
    SELECT 'video_details_dly', inserted_date, views, bool_or(kept) OVER (PARTITION BY video_id, inserted_date) FROM videos
)
SELECT table_name, inserted_date, count(*) FILTER (NOT kept) AS rows_removed, count(*) FILTER (kept) AS rows_kept,
    (sum(views) FILTER (kept))::BIGINT AS views_kept
FROM stored WHERE inserted_date > '2020-01-01' GROUP BY table_name, inserted_date
