WITH {{playlist_videos}},
placed AS (
    SELECT playlist_id, views::HUGEINT AS views, row_number() OVER from_top AS place,
        sum(views) OVER from_top - views AS held_above,
        count(*) OVER playlist AS videos, sum(views) OVER playlist AS total
    FROM playlist_videos WHERE views >= 0
    WINDOW playlist AS (PARTITION BY playlist_id), from_top AS (PARTITION BY playlist_id ORDER BY views DESC, video_id)
)
SELECT playlist_id, videos, sum(views) FILTER (place <= (videos + 9) // 10) / total AS top_tenth_share,
    count(*) FILTER (5 * held_above < 4 * total) AS videos_for_80_pct,
    sum(held_above - (place - 1) * views) / (videos * total) AS gini
FROM placed WHERE total > 0 GROUP BY playlist_id, videos, total
