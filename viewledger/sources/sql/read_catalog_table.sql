SELECT * FROM channel_data
