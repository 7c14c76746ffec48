-- Splits the relation "files" into records. Record 1 of a file is its header.
placed_files AS (
    SELECT *, string_split(object_key, '/')[1] AS dataset,
        regexp_extract(object_key, '^video_details/playlist_id=([^/]+)/', 1) AS folder_playlist,
        try_cast(regexp_extract(
            object_key,
            '^(?:channel_data|video_details/playlist_id=[^/]+)/inserted_date=(\d{4}-\d\d-\d\d)/[^/]+\.csv$',
            1
        ) AS DATE) AS inserted_date,
        list_filter(
            list_transform(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+'), lambda line: rtrim(line, chr(13))),
            lambda line: line <> ''
        ) AS lines
    FROM files
),
csv_records AS (
    SELECT file_id, dataset, folder_playlist, inserted_date, record_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM (
        SELECT * EXCLUDE (content, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
        FROM placed_files
    )
)
