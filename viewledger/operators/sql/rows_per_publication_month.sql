SELECT playlist_id, strftime(published_date, '%Y%m')::INT AS published_month, count(*) AS row_count
FROM video_details GROUP BY ALL
