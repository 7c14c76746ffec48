SELECT *, CASE WHEN count(newest_date) OVER () = 2 THEN min(newest_date) OVER () ELSE DATE '2020-01-01' END AS mark
FROM (
    SELECT 'channel_data' AS table_name, max(inserted_date) AS newest_date FROM channel_data
    UNION ALL
    SELECT 'video_details', max(inserted_date) FROM video_details
)
