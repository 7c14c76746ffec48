WITH answers AS (
    SELECT 'channel_responses' AS source, inserted_date, fetched_at, body FROM channel_responses
    UNION ALL SELECT 'playlist_responses', inserted_date, fetched_at, body FROM playlist_responses
    UNION ALL SELECT 'video_responses', inserted_date, fetched_at, body FROM video_responses
)
SELECT source, inserted_date, count(*) AS requests, count(*) - count(items) AS unreadable,
    count(*) FILTER (len(items) = 0) AS empty, avg(nullif(len(items), 0)) AS items_per_request,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at
FROM (SELECT *, {{items}} AS items FROM answers) GROUP BY source, inserted_date
