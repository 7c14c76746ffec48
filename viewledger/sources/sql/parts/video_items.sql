video_json AS (
    SELECT response_id, inserted_date, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM (SELECT *, {{items}} AS items FROM video_responses)
),
video_items AS (
    SELECT response_id, item_no, inserted_date,
        item ->> '$.id' AS video_id,
        item ->> '$.snippet.title' AS title,
        item ->> '$.snippet.publishedAt' AS published_at,
        try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE) AS published_date,
        [item ->> '$.statistics.viewCount', item ->> '$.statistics.likeCount',
            item ->> '$.statistics.favoriteCount', item ->> '$.statistics.commentCount'] AS sent,
        list_transform(sent, {{to_count}}) AS counters,
        counters[1] AS views, counters[2] AS likes, counters[3] AS favorite, counters[4] AS comments,
        CASE
            WHEN coalesce(video_id, '') = '' OR title IS NULL OR published_at IS NULL THEN 'missing_field'
            WHEN published_date IS NULL THEN 'bad_date'
            WHEN list_count(counters) < list_count(sent) THEN 'bad_counter'
        END AS reason
    FROM video_json
)
