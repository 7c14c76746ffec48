WITH seen AS (
    SELECT 'channel_data' AS dataset, playlist_id, inserted_date FROM channel_data
    UNION SELECT 'video_details', playlist_id, inserted_date FROM video_details
),
runs AS (SELECT inserted_date, row_number() OVER (ORDER BY inserted_date) AS run FROM seen GROUP BY inserted_date),
spans AS (
    SELECT playlist_id, min(inserted_date) AS since, max(inserted_date) AS through FROM seen GROUP BY playlist_id
),
expected AS (
    SELECT unnest(['channel_data', 'video_details']) AS dataset, playlist_id, inserted_date, run
    FROM spans JOIN runs ON inserted_date BETWEEN since AND through
),
missing AS (
    SELECT *, run - row_number() OVER (PARTITION BY dataset, playlist_id ORDER BY run) AS island
    FROM expected ANTI JOIN seen USING (dataset, playlist_id, inserted_date)
)
SELECT dataset, playlist_id, min(inserted_date) AS gap_start, max(inserted_date) AS gap_end, count(*) AS missed_runs
FROM missing GROUP BY dataset, playlist_id, island
