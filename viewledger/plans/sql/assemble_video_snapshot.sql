WITH {{video_snapshot}}
SELECT * FROM video_snapshot
