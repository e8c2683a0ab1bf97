-- Each crawl's stretches of requests with pauses of at most five minutes.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH requests AS (
    SELECT DISTINCT fetch_id, crawl_id, fetched_at,
           error_kind IS NOT NULL OR http_status >= 400 OR body IS NULL AS failed
    FROM fetch_log
), pauses AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_crawl AS pause
    FROM requests
    WINDOW in_crawl AS (PARTITION BY crawl_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER in_crawl AS session_no
    FROM pauses
    WINDOW in_crawl AS (PARTITION BY crawl_id ORDER BY fetched_at)
)
SELECT crawl_id,
       min(fetched_at) AS session_start,
       max(fetched_at) AS last_request_at,
       count(*) AS requests,
       count(*) FILTER (failed) AS failures
FROM numbered
GROUP BY crawl_id, session_no
