-- A function from text to the whole 64-bit number that it spells, or null.
lambda spelt: CASE
    WHEN regexp_full_match(spelt, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
        AND try_cast(spelt AS DECIMAL(38, 19)) % 1 = 0
    THEN try_cast(try_cast(spelt AS DECIMAL(38, 19)) AS BIGINT)
END
