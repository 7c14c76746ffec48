notification_records AS (
    SELECT notification_id, received_at, unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.Records[*]') END AS records
        FROM file_notifications
    )
),
announcements AS (
    SELECT notification_id, received_at, record_no,
        record ->> '$.s3.object.key' AS object_key,
        list_transform([record ->> '$.s3.object.size'], {{to_count}})[1] AS size,
        regexp_extract(record ->> '$.eventTime',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$') AS instant,
        regexp_replace(instant, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS with_seconds,
        make_timestamp(epoch_us(try_cast(with_seconds AS TIMESTAMPTZ))) AS event_time,
        string_split(object_key, '/')[1] AS dataset,
        CASE WHEN dataset IN ('channel_data', 'video_details') THEN dataset || '_crawler' END AS crawler
    FROM notification_records
)
