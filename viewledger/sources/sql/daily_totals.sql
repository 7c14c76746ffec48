SELECT inserted_date, count(*) AS row_count, sum(views)::BIGINT AS total_views FROM video_details GROUP BY inserted_date
