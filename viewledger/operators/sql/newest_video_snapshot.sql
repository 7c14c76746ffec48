WITH {{newest_run}}
SELECT * EXCLUDE (landed_at) FROM newest_videos
