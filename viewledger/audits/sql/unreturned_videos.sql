WITH {{playlist_pages}},
{{video_items}}
SELECT DISTINCT playlist_id, inserted_date, video_id,
    video_id IN (SELECT video_id FROM video_items WHERE video_id IS NOT NULL) AS returned_other_day
FROM playlist_items ANTI JOIN video_items USING (video_id, inserted_date) WHERE video_id IS NOT NULL
