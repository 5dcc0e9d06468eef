-- Per-batch counts and running totals of non-empty socket words.
WITH slines AS (
    SELECT line_id, line, make_timestamp(epoch_us(received)) AS received,
           make_timestamp(epoch_us(received) - epoch_us(received) % 5000000) AS batch_start
    FROM socket_lines
),
swords AS (
    SELECT batch_start, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM slines
),
counts AS (SELECT batch_start, word, count(*)::BIGINT AS count FROM swords WHERE word <> '' GROUP BY batch_start, word)
SELECT batch_start, word, count,
       sum(count) OVER (PARTITION BY word ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total,
       strftime(batch_start, '%Y%m%d') AS date
FROM counts
