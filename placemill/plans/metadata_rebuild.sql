-- Metadata for the folders that have none, from their lists and readable pages.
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
), expected AS (
    SELECT crawl_id, id, arg_min(url, line_no) AS url, printf('cafe_%04d.html', id) AS filename
    FROM entries
    GROUP BY crawl_id, id
), headed AS (
    SELECT *, regexp_extract_all(try(decode(content)), '(?is)<h1[^>]*>(.*?)</h1>', 1) AS headings
    FROM page_files
)
SELECT crawl_id, id, filename, url,
       coalesce(regexp_replace(regexp_replace(headings[1], '<[^>]+>', '', 'g'),
                               '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
                'Неизвестно') AS quick_name,
       saved_at AS collected_at
FROM expected
JOIN headed USING (crawl_id, filename)
WHERE headings IS NOT NULL AND crawl_id NOT IN (SELECT crawl_id FROM page_metadata)
