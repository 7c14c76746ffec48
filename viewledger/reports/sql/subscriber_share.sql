SELECT *, round_even(share_pct, 0)::BIGINT AS share_label
FROM (
    SELECT channel_name, subscriber, 100 * subscriber::DOUBLE / nullif(sum(subscriber) OVER (), 0) AS share_pct
    FROM (FROM channel_data QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY channel_name))
)
