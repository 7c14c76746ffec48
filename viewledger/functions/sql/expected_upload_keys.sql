SELECT DISTINCT playlist_id, inserted_date,
    format('video_details/playlist_id={0}/inserted_date={1}/video_details_{1}.csv', playlist_id,
        inserted_date) AS object_key
FROM video_details
