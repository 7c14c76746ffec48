WITH {{playlist_pages}}
SELECT * FROM listing
