-- Positions held by several rows, and whether the rows are identical.
WITH grouped AS (
    SELECT topic, "partition", "offset", count(*)::BIGINT AS copies,
           count(DISTINCT (key, value, "timestamp", "timestampType", headers)) AS variants,
           count(*) FILTER (WHERE key IS NULL) AS null_keys
    FROM topic_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", "offset", copies, variants = 1 AS identical FROM grouped WHERE copies > 1
