WITH daily AS (
    SELECT video_id, inserted_date, first(title ORDER BY landed_at DESC, title DESC) AS title
    FROM video_details GROUP BY video_id, inserted_date
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY inserted_date)
        - row_number() OVER (PARTITION BY video_id, title ORDER BY inserted_date) AS island
    FROM daily
),
versions AS (
    SELECT video_id, title, min(inserted_date) AS valid_from, count(*) AS snapshots
    FROM islands GROUP BY video_id, title, island
)
SELECT video_id, (row_number() OVER history)::INT AS version_no, title, valid_from,
    lead(valid_from) OVER history AS valid_to, snapshots
FROM versions WINDOW history AS (PARTITION BY video_id ORDER BY valid_from)
