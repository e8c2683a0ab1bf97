-- The stretches of numbers that each URL list lacks, and how many of them its metadata has.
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
), borders AS (
    SELECT crawl_id, id::HUGEINT AS id FROM listed WHERE id > 0
    UNION
    SELECT crawl_id, max(id)::HUGEINT + 1 FROM claims GROUP BY crawl_id
), stretches AS (
    SELECT crawl_id, id - 1 AS high,
           lag(id, 1, 0) OVER (PARTITION BY crawl_id ORDER BY id) + 1 AS low
    FROM borders
)
SELECT crawl_id, low::BIGINT AS first_id, high::BIGINT AS last_id,
       (high - low + 1)::BIGINT AS missing,
       (SELECT count(DISTINCT id) FROM recorded
        WHERE recorded.crawl_id = stretches.crawl_id AND id BETWEEN low AND high) AS restorable
FROM stretches
WHERE low <= high
