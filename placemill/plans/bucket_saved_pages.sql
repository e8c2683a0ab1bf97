-- Every metadata entry with the state and size of the file that it names.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
SELECT crawl_id, filename, id, file_id,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN try(decode(content)) IS NULL THEN 'unreadable'
            ELSE 'readable' END AS state,
       octet_length(content) AS size_bytes
FROM page_metadata
LEFT JOIN page_files USING (crawl_id, filename)
