-- Per folder: how its files were found, and how many were missing, parsed, failed or ignored.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH tasks AS (
    SELECT crawl_id, filename FROM page_metadata
    UNION ALL
    SELECT crawl_id, filename
    FROM page_files
    WHERE crawl_id NOT IN (SELECT crawl_id FROM page_metadata)
      AND try_cast(regexp_extract(filename, '^cafe_([0-9]+)\.html$', 1) AS BIGINT) IS NOT NULL
), outcomes AS (
    SELECT crawl_id,
           CASE WHEN file_id IS NULL THEN 'missing'
                WHEN tasks.filename IS NULL THEN 'ignored'
                WHEN try(decode(content)) IS NULL THEN 'error'
                ELSE 'success' END AS outcome
    FROM tasks
    FULL JOIN page_files USING (crawl_id, filename)
)
SELECT crawl_id,
       if(crawl_id IN (SELECT crawl_id FROM page_metadata), 'metadata', 'scan') AS found_by,
       count(*) FILTER (outcome = 'missing') AS missing_files,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (outcome = 'ignored') AS ignored_files
FROM outcomes
GROUP BY crawl_id
