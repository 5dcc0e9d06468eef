-- Presence, emptiness and distinct values per field position.
WITH files AS (
    SELECT path, decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(content), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|[0-9A-F]{2}'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) AS text
    FROM record_files
),
parts AS (
    SELECT path, string_split_regex(text, '\r\n|\r|\n') AS p FROM files
),
cut AS (
    SELECT path, CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM parts
),
lines AS (
    SELECT path, unnest(range(1, len(lines) + 1))::BIGINT AS line_no, unnest(lines) AS line FROM cut
),
records AS (
    SELECT path, line_no, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ';'), ';') END AS fields FROM lines
),
fields AS (SELECT unnest(range(0, len(fields)))::INT AS pos, unnest(fields) AS field FROM records)
SELECT pos, count(*)::BIGINT AS present, count(*) FILTER (WHERE field = '')::BIGINT AS empty,
       count(DISTINCT field)::BIGINT AS distinct_values
FROM fields GROUP BY pos
