WITH RECURSIVE {{playlist_pages}},
by_token AS MATERIALIZED (
    SELECT playlist_id, inserted_date, page_token, next_token, response_id, len(items)::INT AS item_count FROM readable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY playlist_id, inserted_date, page_token)
),
walk AS (
    SELECT *, [response_id] AS path FROM by_token WHERE page_token IS NULL
    UNION ALL
    SELECT page.*, list_append(walk.path, page.response_id)
    FROM walk JOIN by_token page
        ON page.playlist_id = walk.playlist_id AND page.inserted_date = walk.inserted_date
            AND page.page_token = walk.next_token
    WHERE NOT list_contains(walk.path, page.response_id)
)
SELECT playlist_id, inserted_date, len(path)::INT AS step, response_id, item_count,
    (sum(item_count) OVER (PARTITION BY playlist_id, inserted_date ORDER BY len(path)) - item_count)::BIGINT
        AS items_before
FROM walk
