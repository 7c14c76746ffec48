SELECT nullif(channel_name, '') AS channel_name, subscriber, views, videos, playlist_id, inserted_date
FROM channel_data WHERE playlist_id <> ''
