SELECT playlist_id, video_id, title, inserted_date, published_date FROM video_details
