attempts AS (SELECT *, {{items}} AS items FROM playlist_responses),
readable AS (
    SELECT *, CASE WHEN items IS NOT NULL THEN body ->> '$.nextPageToken' END AS next_token
    FROM attempts WHERE items IS NOT NULL
),
playlist_items AS (
    SELECT response_id, playlist_id, inserted_date, page_no,
        unnest(items) ->> '$.contentDetails.videoId' AS video_id, generate_subscripts(items, 1)::INT AS item_no
    FROM readable
),
last_attempts AS (
    SELECT * FROM readable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY playlist_id, inserted_date, page_no)
),
current_pages AS (
    SELECT * FROM last_attempts page
    WHERE NOT EXISTS (
        FROM last_attempts earlier
        WHERE earlier.playlist_id = page.playlist_id AND earlier.inserted_date = page.inserted_date
            AND earlier.page_no < page.page_no AND earlier.next_token IS NULL
    )
),
listing AS (
    SELECT playlist_id, inserted_date,
        row_number() OVER (PARTITION BY playlist_id, inserted_date ORDER BY page_no, item_no) AS position, page_no,
            video_id
    FROM playlist_items WHERE video_id IS NOT NULL AND response_id IN (SELECT response_id FROM current_pages)
)
