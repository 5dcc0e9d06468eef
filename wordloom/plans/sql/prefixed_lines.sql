-- Every socket line with the consumer prefix.
WITH slines AS (
    SELECT line_id, line, make_timestamp(epoch_us(received)) AS received,
           make_timestamp(epoch_us(received) - epoch_us(received) % 5000000) AS batch_start
    FROM socket_lines
),
swords AS (
    SELECT batch_start, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM slines
)
SELECT line_id, 'Message from consumer:' || line AS text FROM slines
