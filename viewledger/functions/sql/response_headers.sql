SELECT response_id, parsed ->> '$.etag' AS etag, parsed ->> '$.error.code' AS error_code,
    parsed ->> '$.items[0].id' AS first_video_id
FROM (SELECT response_id, CASE WHEN json_valid(body) THEN body END AS parsed FROM video_responses)
