-- Every video row paired with the channel rows of its playlist and date.
named_videos AS (
    SELECT video.*, channel.channel_name,
        (year(published_date) * 100 + month(published_date))::INT AS published_month,
        strftime(published_date, '%b %Y') AS publishedmonthyear,
        video.inserted_date = max(video.inserted_date) OVER (PARTITION BY video.playlist_id) AS is_latest
    FROM video_details video LEFT JOIN channel_data channel USING (playlist_id, inserted_date)
)
