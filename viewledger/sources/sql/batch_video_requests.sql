WITH {{playlist_pages}}
SELECT playlist_id, inserted_date, ((position + 49) // 50)::INT AS batch_no,
    string_agg(video_id, ',' ORDER BY position) AS video_ids, count(*)::INT AS id_count
FROM listing GROUP BY ALL
