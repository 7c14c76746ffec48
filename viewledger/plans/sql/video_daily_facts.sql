SELECT video_id, inserted_date,
    coalesce(crawled.views.long, doubles[1], texts[1]) AS views, doubles[2] AS likes,
    coalesce(crawled.favorite.long, doubles[3], texts[2]) AS favorite, doubles[4] AS comments,
    crawled.views.long AS views_long_only, crawled.favorite.long AS favorite_long_only
FROM (
    SELECT *,
        list_transform(
            [views.double, likes, favorite.double, comments], lambda x: CASE WHEN x = floor(x)
                THEN try_cast(x AS BIGINT) END
        ) AS doubles,
        list_transform([views.string, favorite.string], {{to_count}}) AS texts
    FROM crawled_videos
) crawled
