SELECT * EXCLUDE (landed_at) FROM video_details WHERE inserted_date > DATE '2025-01-24'
