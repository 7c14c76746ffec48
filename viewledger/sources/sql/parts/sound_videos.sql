{{csv_records}},
sound_videos AS (
    SELECT folder_playlist AS playlist_id, inserted_date, fields[1] AS video_id, fields[2] AS title, published_date,
        counters[1] AS views, counters[2] AS likes, counters[3] AS favorite, counters[4] AS comments
    FROM (
        SELECT *, try_cast(regexp_extract(fields[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS published_date,
            list_transform(fields[4:7], {{to_count}}) AS counters
        FROM csv_records
    )
    WHERE dataset = 'video_details' AND inserted_date IS NOT NULL AND record_no > 1 AND len(fields) = 7
        AND fields[1] IS NOT NULL AND (fields[3] IS NULL OR published_date IS NOT NULL)
        AND list_count(counters) = list_count(fields[4:7])
)
