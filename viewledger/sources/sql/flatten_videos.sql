WITH {{video_items}}
SELECT response_id, item_no, inserted_date, video_id, title, published_date, views, likes, favorite, comments
FROM video_items
