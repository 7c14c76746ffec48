WITH {{video_snapshot}}
SELECT * REPLACE (nullif(title, '') AS title) FROM video_snapshot
