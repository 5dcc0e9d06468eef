-- Messages, null values and words per batch and partition.
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM topic_messages WHERE topic = 'spark'
),
mlines AS (
    SELECT "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS batch_start,
           decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|[0-9A-F]{2}'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) AS line, value
    FROM msgs
),
mwords AS (
    SELECT batch_start, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM mlines
)
SELECT batch_start, "partition", count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       coalesce(sum(len(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)), 0)::BIGINT AS words
FROM mlines GROUP BY batch_start, "partition"
