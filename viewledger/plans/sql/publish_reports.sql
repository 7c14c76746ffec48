WITH {{named_videos}},
{{newest_run}},
winners AS (
    SELECT home.playlist_id, video_id, fact.views FROM newest_videos fact JOIN newest_videos home USING (video_id)
    QUALIFY fact.views IS NOT DISTINCT FROM max(fact.views) OVER (PARTITION BY home.playlist_id)
)
SELECT 'subscribers' AS report, channel_name, NULL::VARCHAR AS item, subscriber::DOUBLE AS value
FROM channel_data QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY channel_name)
UNION ALL
SELECT 'video_counts', channel_name, playlist_id, count(*)
FROM newest_videos LEFT JOIN newest_channels USING (playlist_id, inserted_date) GROUP BY channel_name, playlist_id
UNION ALL
SELECT 'publishing_trend', channel_name, published_month::VARCHAR, count(*)
FROM named_videos WHERE published_date BETWEEN DATE '2024-02-29' AND DATE '2025-01-31'
GROUP BY channel_name, published_month
UNION ALL
SELECT 'most_viewed', channel_name, video_id, winners.views FROM winners LEFT JOIN newest_channels USING (playlist_id)
UNION ALL
SELECT 'monthly_views', channel_name, published_month::VARCHAR, sum(views) / 1000
FROM named_videos WHERE is_latest AND published_month BETWEEN 202402 AND 202501
GROUP BY channel_name, playlist_id, published_month
