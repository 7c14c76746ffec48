WITH {{current_files}},
{{csv_records}}
SELECT fields[1] AS channel_name, counters[1] AS subscriber, counters[2] AS views, counters[3] AS videos,
    fields[5] AS playlist_id, inserted_date
FROM (SELECT *, list_transform(fields[2:4], {{to_count}}) AS counters FROM csv_records)
WHERE dataset = 'channel_data' AND inserted_date IS NOT NULL AND record_no > 1 AND len(fields) = 5
    AND fields[5] IS NOT NULL AND list_count(counters) = list_count(fields[2:4])
