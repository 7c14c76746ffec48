SELECT (position + 49) // 50 AS batch_no, string_agg(channel_id, ',' ORDER BY position) AS channel_ids,
    count(*)::INT AS id_count
FROM (
    SELECT channel_id, row_number() OVER (ORDER BY entry_id) AS position
    FROM tracked_channels WHERE channel_id IS NOT NULL
)
GROUP BY ALL
