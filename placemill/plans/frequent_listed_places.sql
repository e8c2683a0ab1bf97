-- The places on at least 0.2% of the list lines that name a place.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(line_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
        '^([0-9]+)\.[\s\v\x{85}\p{Z}]+(.+)$', ['number', 'url']) AS part
    FROM url_lines
), entries AS (
    SELECT crawl_id, line_no, try_cast(part.number AS BIGINT) AS id, part.url AS url
    FROM parts
    WHERE id IS NOT NULL
), listed AS (
    SELECT try_cast(regexp_extract(url, '/firm/([0-9]*)', 1) AS BIGINT) AS place_id
    FROM entries
    WHERE place_id IS NOT NULL
)
SELECT place_id, count(*) AS listings, (SELECT count(*) FROM listed) AS total_listings
FROM listed
GROUP BY place_id
HAVING count(*) * 500 >= (SELECT count(*) FROM listed)
