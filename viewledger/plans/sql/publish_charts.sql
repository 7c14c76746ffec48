WITH {{named_videos}},
{{newest_run}},
charted AS (
    SELECT unnest(['Orvanti Daily', 'Quelbrin News', 'Tazmiro Markets', 'Hulvessa Live', 'Drenkalo Report']) AS name
),
points AS (
    SELECT name AS channel_name, unnest(list_append(range(202402, 202413), 202501))::INT AS published_month FROM charted
),
slices AS (
    SELECT 'subscriber_pie' AS chart, channel_name, subscriber AS value
    FROM channel_data QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY channel_name)
    UNION ALL
    SELECT 'video_pie', channel_name, count(*)
    FROM newest_videos LEFT JOIN newest_channels USING (playlist_id, inserted_date) GROUP BY channel_name, playlist_id
)
SELECT chart, channel_name, NULL::INT AS published_month, value::DOUBLE AS value,
    100 * value::DOUBLE / nullif(sum(value) OVER (PARTITION BY chart), 0) AS share_pct
FROM slices
UNION ALL
SELECT 'trend_lines', channel_name, published_month,
    count(*) FILTER (published_date BETWEEN DATE '2024-02-29' AND DATE '2025-01-31'), NULL
FROM points LEFT JOIN named_videos USING (channel_name, published_month) GROUP BY channel_name, published_month
UNION ALL
SELECT 'views_bars', channel_name, published_month, sum(views) / 1000, NULL
FROM points JOIN named_videos USING (channel_name, published_month) WHERE is_latest
GROUP BY channel_name, playlist_id, published_month
