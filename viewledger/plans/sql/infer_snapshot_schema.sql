WITH {{current_files}},
{{csv_records}},
cells AS (
    SELECT record.dataset, lower(coalesce(unnest(header.fields), '')) AS column_name, unnest(record.fields) AS cell
    FROM csv_records record JOIN csv_records header USING (file_id) JOIN files USING (file_id)
    WHERE header.record_no = 1 AND record.record_no > 1 AND len(header.fields) = len(record.fields)
        AND object_key LIKE '%.csv' AND record.dataset IN ('channel_data', 'video_details')
),
kinds AS (
    SELECT dataset, column_name, CASE
        WHEN cell IS NULL THEN NULL
        WHEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'long'
        WHEN regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'double'
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL THEN 'date'
        ELSE 'string'
    END AS kind
    FROM cells
)
SELECT dataset, column_name, count(*) FILTER (kind IS NULL) AS empty_count,
    count(*) FILTER (kind = 'long') AS long_count,
    count(*) FILTER (kind = 'double') AS double_count, count(*) FILTER (kind = 'date') AS date_count,
    count(*) FILTER (kind = 'string') AS string_count,
    CASE count(DISTINCT kind) WHEN 0 THEN 'string' WHEN 1 THEN min(kind) ELSE 'choice' END AS inferred_type
FROM kinds GROUP BY dataset, column_name
