WITH {{announcements}},
moments AS (
    SELECT dataset, received_at, count(*) AS records, try_cast(
        regexp_extract(string_split(replace(object_key, '%3D', '='), '/')[-2], '^inserted_date=(\d{4}-\d\d-\d\d)$',
            1) AS DATE
    ) AS inserted_date
    FROM announcements WHERE crawler IS NOT NULL GROUP BY ALL
),
pauses AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY dataset, inserted_date ORDER BY received_at) AS pause
    FROM moments WHERE inserted_date IS NOT NULL
),
bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (PARTITION BY dataset, inserted_date
        ORDER BY received_at) AS burst
    FROM pauses
)
SELECT dataset, inserted_date, min(received_at) AS burst_start, max(received_at) AS burst_end,
    sum(records)::BIGINT AS records
FROM bursts GROUP BY dataset, inserted_date, burst
