WITH {{named_videos}}
SELECT channel_name, playlist_id, published_month, sum(views)::BIGINT AS totalviews, sum(likes)::BIGINT AS totallikes,
    sum(favorite)::BIGINT AS totalfavorite, sum(comments)::BIGINT AS totalcomments
FROM named_videos GROUP BY ALL
