WITH {{announcements}},
paths AS (
    SELECT unnest(regexp_extract(
        replace(object_key, '%3D', '='),
            '^video_details/playlist_id=([^/]+)/inserted_date=(\d{4}-\d\d-\d\d)/[^/]+\.csv$',
        ['playlist_id', 'day']
    ))
    FROM announcements
),
both_sides AS (
    SELECT playlist_id, try_cast(day AS DATE) AS inserted_date, 'pending' AS side FROM paths
    WHERE try_cast(day AS DATE) IS NOT NULL
    UNION ALL SELECT playlist_id, inserted_date, 'unannounced' FROM video_details
)
SELECT playlist_id, inserted_date, min(side) AS status,
    count(*) FILTER (side = 'pending') AS announcements, count(*) FILTER (side = 'unannounced') AS row_count
FROM both_sides GROUP BY playlist_id, inserted_date HAVING count(DISTINCT side) = 1
