-- Each line of the URL lists with its status and, if valid, its number and URL.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(line_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
        '^([0-9]+)\.[\s\v\x{85}\p{Z}]+(.+)$', ['number', 'url']) AS part
    FROM url_lines
)
SELECT crawl_id, line_no,
       CASE WHEN try_cast(part.number AS BIGINT) IS NOT NULL THEN 'ok'
            WHEN regexp_full_match(line_text, '[\s\v\x{85}\p{Z}]*') THEN 'blank'
            ELSE 'malformed' END AS status,
       try_cast(part.number AS BIGINT) AS id,
       CASE WHEN status = 'ok' THEN part.url END AS url
FROM parts
