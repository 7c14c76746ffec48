WITH {{named_videos}}
SELECT published_month, publishedmonthyear, sum(views) / 1000 AS totalviews
FROM named_videos WHERE is_latest AND channel_name = 'Orvanti Daily' AND published_month BETWEEN 202402 AND 202501
GROUP BY playlist_id, published_month, publishedmonthyear ORDER BY published_month
