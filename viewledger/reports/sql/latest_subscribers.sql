SELECT channel_name, subscriber FROM channel_data
QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY channel_name)
