SELECT DISTINCT strftime(published_date, '%Y%m')::INT AS published_month,
    strftime(published_date, '%b %Y') AS publishedmonthyear
FROM video_details WHERE published_date IS NOT NULL
