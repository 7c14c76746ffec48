SELECT playlist_id, video_id, title, inserted_date, published_date FROM video_details
WHERE inserted_date > DATE '2020-01-01'
