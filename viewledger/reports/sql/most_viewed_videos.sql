WITH {{newest_run}},
winners AS (
    SELECT home.playlist_id, video_id, fact.views FROM newest_videos fact JOIN newest_videos home USING (video_id)
    QUALIFY fact.views IS NOT DISTINCT FROM max(fact.views) OVER (PARTITION BY home.playlist_id)
)
SELECT channel_name, winners.views, video_id FROM winners LEFT JOIN newest_channels USING (playlist_id)
