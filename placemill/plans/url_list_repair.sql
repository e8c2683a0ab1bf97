-- One URL for each list number: that of its first line, or else of its metadata entries.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(line_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
        '^([0-9]+)\.[\s\v\x{85}\p{Z}]+(.+)$', ['number', 'url']) AS part
    FROM url_lines
), listed AS (
    SELECT crawl_id, line_no, try_cast(part.number AS BIGINT) AS id, part.url AS url
    FROM parts
    WHERE id IS NOT NULL
), recorded AS (
    SELECT crawl_id, id, url
    FROM page_metadata
    WHERE id >= 0 AND NOT regexp_matches(url, '^$|[\r\n]|^[\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}]$')
), claims AS (
    SELECT * FROM listed UNION ALL BY NAME SELECT * FROM recorded
)
SELECT crawl_id, id,
       coalesce(arg_min(claims.url, line_no), min(claims.url)) AS url,
       CASE WHEN count(line_no) > 0 THEN 'list' ELSE 'metadata' END AS origin,
       count(DISTINCT claims.url) > 1 AS disputed
FROM claims
GROUP BY crawl_id, id
