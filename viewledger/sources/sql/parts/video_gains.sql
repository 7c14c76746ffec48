video_readings AS (
    SELECT video_id, inserted_date, max(views) AS views FROM video_details WHERE views IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT today.video_id, today.inserted_date, today.views - yesterday.views AS views_gained
    FROM video_readings today
    JOIN video_readings yesterday ON yesterday.video_id = today.video_id
        AND yesterday.inserted_date = today.inserted_date - 1
)
