SELECT playlist_id, inserted_date, due_at, first_landed_at
FROM (SELECT playlist_id, inserted_date, min(landed_at) + INTERVAL 6 HOURS AS due_at FROM channel_data GROUP BY ALL)
LEFT JOIN (SELECT playlist_id, inserted_date, min(landed_at) AS first_landed_at FROM video_details GROUP BY ALL)
    USING (playlist_id, inserted_date)
WHERE first_landed_at IS NULL OR first_landed_at > due_at
