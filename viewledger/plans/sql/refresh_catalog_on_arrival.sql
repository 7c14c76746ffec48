WITH {{announcements}},
{{current_files}},
{{csv_records}}
SELECT dataset, regexp_extract(object_key, '^[^/]*/(.*)/', 1) AS partition_path,
    count(*) AS file_count, sum(greatest(len(lines) - 1, 0))::BIGINT AS record_count
FROM placed_files WHERE inserted_date IS NOT NULL AND dataset IN (SELECT dataset FROM announcements)
GROUP BY ALL
