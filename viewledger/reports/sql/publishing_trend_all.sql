WITH {{named_videos}}
SELECT channel_name, count(*) AS video_counts, published_month, publishedmonthyear
FROM named_videos WHERE published_date BETWEEN DATE '2024-02-29' AND DATE '2025-01-31'
GROUP BY ALL ORDER BY channel_name NULLS FIRST, published_month
