newest_videos AS (FROM video_details WHERE inserted_date = (SELECT max(inserted_date) FROM video_details)),
newest_channels AS (FROM channel_data WHERE inserted_date = (SELECT max(inserted_date) FROM channel_data))
