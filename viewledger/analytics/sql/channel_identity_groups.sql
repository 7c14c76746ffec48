WITH RECURSIVE holdings AS (
    SELECT playlist_id, 'name ' || channel_name AS shared FROM channel_data
    UNION SELECT playlist_id, 'video ' || video_id FROM video_details
),
links AS MATERIALIZED (
    SELECT DISTINCT one.playlist_id AS source, other.playlist_id AS target
    FROM holdings one JOIN holdings other USING (shared)
),
reach AS (
    SELECT playlist_id, playlist_id AS reached FROM holdings
    UNION SELECT playlist_id, target FROM reach JOIN links ON source = reached
)
SELECT playlist_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY playlist_id
