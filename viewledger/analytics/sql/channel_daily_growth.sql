WITH chosen AS (
    FROM channel_data
    QUALIFY row_number() OVER (PARTITION BY playlist_id, inserted_date
        ORDER BY landed_at DESC, subscriber DESC, views DESC) = 1
),
ranked AS (
    SELECT *, CASE WHEN subscriber IS NOT NULL
        THEN dense_rank() OVER (PARTITION BY inserted_date ORDER BY subscriber DESC) END::INT AS place
    FROM chosen
)
SELECT today.playlist_id, today.inserted_date, today.subscriber, today.place AS subscriber_rank,
    earlier.inserted_date AS previous_date, today.subscriber - earlier.subscriber AS subscribers_gained,
    today.views - earlier.views AS views_gained, earlier.place - today.place AS places_gained
FROM ranked today
ASOF LEFT JOIN ranked earlier ON today.playlist_id = earlier.playlist_id AND today.inserted_date > earlier.inserted_date
