{{channel_items}},
channel_snapshot AS (
    SELECT playlist_id, inserted_date, nullif(channel_name, '') AS channel_name, subscriber, views, videos
    FROM channel_items WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id, inserted_date ORDER BY response_id DESC, item_no DESC) = 1
)
