-- The elements of a body's items array, or null if the body is not JSON with such an array.
CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END
END
