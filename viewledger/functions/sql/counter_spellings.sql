WITH {{video_items}}
SELECT spelling, count(*) AS row_count, number
FROM (SELECT unnest(sent) AS spelling, unnest(counters) AS number FROM video_items)
WHERE spelling IS NOT NULL GROUP BY ALL
