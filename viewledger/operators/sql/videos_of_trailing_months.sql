SELECT playlist_id, inserted_date, video_id, views, strftime(published_date, '%Y%m')::INT AS published_month
FROM video_details WHERE published_date BETWEEN DATE '2024-02-01' AND DATE '2025-01-31'
