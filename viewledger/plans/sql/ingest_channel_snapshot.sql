WITH {{channel_snapshot}}
SELECT * FROM channel_snapshot
