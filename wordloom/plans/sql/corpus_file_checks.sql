-- Byte-order mark, UTF-8 validity, line endings and copies per corpus file.
WITH checks AS (
    SELECT path, content, octet_length(content)::BIGINT AS n_bytes,
           coalesce(content[1:3] = '\xEF\xBB\xBF'::BLOB, false) AS has_bom,
           try(decode(content)) IS NOT NULL AS valid_utf8,
           length(regexp_extract_all(hex(content), '0D0A|0D|0A|[0-9A-F]{2}'))
               - length(list_filter(regexp_extract_all(hex(content), '0D0A|0D|0A|[0-9A-F]{2}'), lambda t: t NOT IN ('0D0A', '0D', '0A'))) AS n_endings,
           length(list_filter(regexp_extract_all(hex(content), '0D0A|0D|0A|[0-9A-F]{2}'), lambda t: t = '0D0A')) AS crlf,
           length(list_filter(regexp_extract_all(hex(content), '0D0A|0D|0A|[0-9A-F]{2}'), lambda t: t = '0D')) AS cr,
           length(list_filter(regexp_extract_all(hex(content), '0D0A|0D|0A|[0-9A-F]{2}'), lambda t: t = '0A')) AS lf
    FROM corpus_files
)
SELECT a.path, a.n_bytes, a.has_bom, a.valid_utf8,
       CASE WHEN a.n_endings = 0 THEN 'none'
            WHEN a.crlf = 0 AND a.cr = 0 THEN 'lf'
            WHEN a.cr = 0 AND a.lf = 0 THEN 'crlf'
            WHEN a.crlf = 0 AND a.lf = 0 THEN 'cr'
            ELSE 'mixed' END AS endings,
       (SELECT min(b.path) FROM checks b WHERE b.path <> a.path AND b.content = a.content) AS same_as
FROM checks a
