WITH keys AS (
    SELECT object_key, count(*) AS uploads, string_split(object_key, '/') AS segments,
        try_cast(regexp_extract(object_key, '/inserted_date=(\d{4}-\d\d-\d\d)/[^/]+\.csv$', 1) AS DATE) AS day
    FROM snapshot_files GROUP BY object_key
),
judged AS (
    SELECT *, CASE
        WHEN day IS NULL THEN 'foreign'
        WHEN segments[1] = 'channel_data' AND len(segments) = 3 THEN 'proper'
        WHEN segments[1] <> 'video_details' OR len(segments) <> 4 THEN 'foreign'
        WHEN regexp_full_match(segments[2], 'playlist_id=.+') THEN 'proper'
        WHEN regexp_full_match(segments[2], '[^=]+') THEN 'bare'
        ELSE 'foreign'
    END AS layout
    FROM keys
)
SELECT object_key, uploads, layout, segments[1] AS dataset,
    CASE WHEN layout = 'bare' THEN segments[2] WHEN layout = 'proper' AND len(segments) = 4
        THEN segments[2][13:] END AS playlist_id,
    CASE WHEN layout <> 'foreign' THEN day END AS inserted_date,
    CASE layout WHEN 'proper' THEN object_key WHEN 'bare'
        THEN 'video_details/playlist_id=' || object_key[15:] END AS proper_key
FROM judged
