playlist_videos AS (
    SELECT playlist_id, video_id, max(views) AS views, max(likes) AS likes, max(comments) AS comments,
        year(min(published_date))::INT AS published_year,
        (year(min(published_date)) * 100 + month(min(published_date)))::INT AS published_month
    FROM (FROM video_details QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY playlist_id))
    GROUP BY playlist_id, video_id
)
