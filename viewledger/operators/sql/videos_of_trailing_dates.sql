SELECT playlist_id, inserted_date, video_id, views, published_date
FROM video_details WHERE published_date BETWEEN DATE '2024-02-29' AND DATE '2025-01-31'
