-- Every numbered page file with its size and, if it is valid UTF-8, its text.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
SELECT crawl_id, filename,
       try_cast(regexp_extract(filename, '^cafe_([0-9]+)\.html$', 1) AS BIGINT) AS id,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN try(decode(content)) IS NULL THEN 'bad_encoding'
            ELSE 'success' END AS status,
       octet_length(content) AS size_bytes,
       try(decode(content)) AS html
FROM page_files
WHERE id IS NOT NULL
