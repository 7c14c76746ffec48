WITH {{video_items}}
SELECT response_id, item_no, published_at, published_date FROM video_items WHERE published_at IS NOT NULL
