WITH {{channel_items}},
expected AS (
    SELECT DISTINCT channel_id, unnest((SELECT list(DISTINCT inserted_date) FROM channel_responses)) AS inserted_date
    FROM tracked_channels WHERE channel_id IS NOT NULL
)
SELECT channel_id, inserted_date, count(response_id) AS times_returned,
    last(playlist_id ORDER BY response_id, item_no) FILTER (playlist_id <> '') AS playlist_id
FROM expected LEFT JOIN channel_items USING (channel_id, inserted_date) GROUP BY channel_id, inserted_date
