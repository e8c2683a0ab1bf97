-- The list entries of saved crawls whose page is missing, unreadable or cut off.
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
)
SELECT crawl_id, id, url, filename,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN try(decode(content)) IS NULL THEN 'unreadable'
            WHEN try(decode(content)) NOT ILIKE '%</html>%' THEN 'incomplete' END AS reason
FROM expected
JOIN crawls USING (crawl_id)
LEFT JOIN page_files USING (crawl_id, filename)
WHERE kind = 'saved' AND reason IS NOT NULL
