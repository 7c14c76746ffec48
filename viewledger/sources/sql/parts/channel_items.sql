channel_json AS (
    SELECT response_id, inserted_date, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, {{items}} AS items FROM channel_responses)
),
channel_items AS (
    SELECT response_id, item_no, inserted_date,
        item ->> '$.id' AS channel_id,
        item ->> '$.snippet.title' AS channel_name,
        item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id,
        [item ->> '$.statistics.subscriberCount', item ->> '$.statistics.viewCount',
            item ->> '$.statistics.videoCount'] AS sent,
        list_transform(sent, {{to_count}}) AS counters,
        counters[1] AS subscriber, counters[2] AS views, counters[3] AS videos,
        CASE
            WHEN channel_name IS NULL OR coalesce(playlist_id, '') = '' OR list_count(sent) < 3 THEN 'missing_field'
            WHEN list_count(counters) < 3 THEN 'bad_counter'
        END AS reason
    FROM channel_json
)
