-- The 10 most frequent words of every socket batch.
WITH slines AS (
    SELECT line_id, line, make_timestamp(epoch_us(received)) AS received,
           make_timestamp(epoch_us(received) - epoch_us(received) % 5000000) AS batch_start
    FROM socket_lines
),
swords AS (
    SELECT batch_start, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM slines
),
counts AS (SELECT batch_start, word, count(*)::BIGINT AS count FROM swords GROUP BY batch_start, word)
SELECT batch_start, rank, word, count FROM (
    SELECT batch_start, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word)::INT AS rank, word, count
    FROM counts) WHERE rank <= 10
