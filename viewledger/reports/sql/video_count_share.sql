WITH {{newest_run}}
SELECT *, round_even(share_pct, 0)::BIGINT AS share_label
FROM (
    SELECT channel_name, playlist_id, count(*) AS video_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM newest_videos LEFT JOIN newest_channels USING (playlist_id, inserted_date) GROUP BY channel_name, playlist_id
)
