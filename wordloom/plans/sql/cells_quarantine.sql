-- Raw store cells that break the layout, with the reason.
WITH c AS (SELECT DISTINCT row_key, family, qualifier, make_timestamp(epoch_us(version)) AS version, value FROM word_cells)
SELECT row_key, family, qualifier, version, reason FROM (
    SELECT row_key, family, qualifier, version,
        CASE WHEN NOT ((family = 'word' AND qualifier = 'word') OR (family = 'count' AND qualifier = 'count')
                       OR (family = 'date' AND qualifier = 'date')) THEN 'unknown_column'
             WHEN family = 'count' AND octet_length(value) <> 4 THEN 'bad_count'
             WHEN family = 'date' AND NOT (octet_length(value) = 8
                  AND regexp_full_match(try(decode(value)), '[0-9]{8}')
                  AND try_strptime(try(decode(value)), '%Y%m%d') IS NOT NULL) THEN 'bad_date'
             WHEN family = 'word' AND value <> row_key THEN 'word_mismatch' END AS reason
    FROM c) WHERE reason IS NOT NULL
