WITH {{newest_run}},
kept AS (
   
    FROM newest_videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY views DESC, title DESC, playlist_id DESC) = 1
),
tagged AS (
    SELECT DISTINCT video_id, playlist_id, views,
        lower(unnest(regexp_extract_all(title, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM kept
)
SELECT hashtag, count(*) AS videos, count(DISTINCT playlist_id) AS playlists, sum(views)::BIGINT AS total_views,
    avg(views) AS mean_views
FROM tagged GROUP BY hashtag
