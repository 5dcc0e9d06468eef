-- Every version of every count cell with the change to the older one.
WITH c AS (
    SELECT DISTINCT row_key, make_timestamp(epoch_us(version)) AS version,
           CASE WHEN octet_length(value) >= 4 THEN
               ('0x' || substr(hex(value), 1, 8))::BIGINT
               - CASE WHEN ('0x' || substr(hex(value), 1, 8))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END
           END AS count
    FROM word_cells WHERE family = 'count' AND qualifier = 'count'
)
SELECT decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(row_key), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|[0-9A-F]{2}'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) AS word, version, count::BIGINT AS count,
       lag(count) OVER (PARTITION BY row_key ORDER BY version)::BIGINT AS previous,
       (count - lag(count) OVER (PARTITION BY row_key ORDER BY version))::BIGINT AS change
FROM c
