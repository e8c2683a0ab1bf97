-- The file names on which a saved crawl's list, metadata and files disagree.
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
    SELECT crawl_id, printf('cafe_%04d.html', id) AS filename, count(*) AS n
    FROM entries
    GROUP BY ALL
), described AS (
    SELECT crawl_id, filename, count(*) AS n FROM page_metadata GROUP BY ALL
), names AS (
    SELECT crawl_id, filename, coalesce(listed.n, 0) AS list_lines,
           coalesce(described.n, 0) AS metadata_rows, file_id IS NOT NULL AS has_file
    FROM listed
    FULL JOIN described USING (crawl_id, filename)
    FULL JOIN page_files USING (crawl_id, filename)
)
SELECT *, CASE WHEN NOT has_file THEN if(metadata_rows > 0, 'file_lost', 'not_downloaded')
               WHEN list_lines = 0 THEN 'unlisted'
               WHEN metadata_rows = 0 THEN 'no_metadata'
               ELSE 'repeated' END AS issue
FROM names
WHERE NOT (list_lines = 1 AND metadata_rows = 1 AND has_file)
  AND crawl_id IN (SELECT crawl_id FROM crawls WHERE kind = 'saved')
