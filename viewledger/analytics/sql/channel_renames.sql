WITH names AS (
    SELECT playlist_id, inserted_date AS day, last(channel_name ORDER BY landed_at, channel_name) AS name
    FROM channel_data WHERE channel_name IS NOT NULL GROUP BY playlist_id, inserted_date
),
changes AS (
    SELECT playlist_id, day AS renamed_on, lag(name) OVER (PARTITION BY playlist_id ORDER BY day) AS old_name,
        name AS new_name
    FROM names QUALIFY old_name <> new_name
)
SELECT *,
    EXISTS (FROM names
        WHERE name = new_name AND day < renamed_on AND names.playlist_id = changes.playlist_id) AS changed_back,
    EXISTS (FROM names
        WHERE name = new_name AND day < renamed_on AND names.playlist_id <> changes.playlist_id) AS used_by_other
FROM changes
