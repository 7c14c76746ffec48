WITH {{playlist_pages}},
checked AS (
    SELECT response_id, page_token IS NULL AS is_first, next_token IS NULL AS is_last, next_token IS NOT NULL
        AND NOT EXISTS (
        FROM last_attempts other
        WHERE other.playlist_id = page.playlist_id AND other.inserted_date = page.inserted_date
            AND other.page_token = page.next_token
    ) AS dangles
    FROM last_attempts page
)
SELECT playlist_id, inserted_date, count(is_first) AS pages, count(*) FILTER (items IS NULL) AS unreadable,
    count(*) FILTER (dangles) AS dangling_tokens, count(*) FILTER (is_first) > 0 AS has_first,
    count(*) FILTER (is_last) > 0 AS has_last, has_first AND has_last AND dangling_tokens = 0 AS complete
FROM attempts LEFT JOIN checked USING (response_id) GROUP BY playlist_id, inserted_date
