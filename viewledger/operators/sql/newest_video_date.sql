SELECT max(inserted_date) AS newest_date FROM video_details
