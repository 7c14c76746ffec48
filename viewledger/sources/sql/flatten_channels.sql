WITH {{channel_items}}
SELECT response_id, item_no, inserted_date, channel_id, channel_name, subscriber, views, videos, playlist_id
FROM channel_items
