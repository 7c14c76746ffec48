WITH {{current_files}},
{{sound_videos}}
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date FROM sound_videos
