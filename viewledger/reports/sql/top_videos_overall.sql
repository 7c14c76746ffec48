WITH {{newest_run}},
best AS (
    FROM newest_videos WHERE views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY views DESC, playlist_id, title NULLS LAST) = 1
)
SELECT (row_number() OVER (ORDER BY views DESC, video_id))::INT AS position, video_id, playlist_id, title, views
FROM best ORDER BY position LIMIT 10000
