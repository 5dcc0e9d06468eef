-- Lines a session sent twice in a row, with the time since the first.
WITH s AS (
    SELECT session_id, line_no, line, make_timestamp(epoch_us(received)) AS received,
           lag(line) OVER (PARTITION BY session_id ORDER BY line_no, line_id) AS prev_line,
           lag(epoch_us(received)) OVER (PARTITION BY session_id ORDER BY line_no, line_id) AS prev_us,
           row_number() OVER (PARTITION BY session_id ORDER BY line_no, line_id) AS k
    FROM socket_lines
)
SELECT session_id, line_no, line, received, ((epoch_us(received) - prev_us) // 1000)::BIGINT AS gap_ms
FROM s WHERE k > 1 AND line = prev_line
