SELECT entry_id, channel_id, DATE '2025-01-31' AS inserted_date FROM tracked_channels
