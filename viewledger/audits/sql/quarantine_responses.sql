WITH {{channel_items}},
{{playlist_pages}},
{{video_items}},
bodies AS (
    SELECT 'channel_responses' AS source, response_id, body FROM channel_responses
    UNION ALL SELECT 'playlist_responses', response_id, body FROM playlist_responses
    UNION ALL SELECT 'video_responses', response_id, body FROM video_responses
)
SELECT source, response_id, 0 AS item_no, 'bad_body' AS reason FROM bodies WHERE {{items}} IS NULL
UNION ALL SELECT 'channel_responses', response_id, item_no, reason FROM channel_items WHERE reason IS NOT NULL
UNION ALL SELECT 'playlist_responses', response_id, item_no, 'missing_field' FROM playlist_items
WHERE coalesce(video_id, '') = ''
UNION ALL SELECT 'video_responses', response_id, item_no, reason FROM video_items WHERE reason IS NOT NULL
