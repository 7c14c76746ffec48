SELECT playlist_id, inserted_date, count(*) AS row_count, sum(views)::BIGINT AS total_views
FROM video_details GROUP BY playlist_id, inserted_date
QUALIFY inserted_date >= DATE '2025-01-18' OR inserted_date = max(inserted_date) OVER (
    PARTITION BY playlist_id, date_trunc('week', inserted_date), inserted_date < DATE '2025-01-18'
)
