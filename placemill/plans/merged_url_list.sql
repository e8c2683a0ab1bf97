-- All valid list lines under one numbering, with the first number of each line's place.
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
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY crawl_id, line_no) AS new_id,
           try_cast(regexp_extract(url, '/firm/([0-9]*)', 1) AS BIGINT) AS place_id
    FROM entries
)
SELECT new_id, crawl_id, line_no, url,
       if(place_id IS NULL, new_id, min(new_id) OVER (PARTITION BY place_id)) AS first_id
FROM numbered
