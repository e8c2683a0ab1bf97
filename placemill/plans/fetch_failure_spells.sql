-- Each crawl's runs of at least three failed plain requests.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH requests AS (
    SELECT DISTINCT crawl_id, fetch_id, fetched_at, http_status,
           error_kind IS NOT NULL OR http_status IS NULL OR http_status >= 400 AS failed
    FROM fetch_log
    WHERE client = 'http'
), runs AS (
    SELECT *, row_number() OVER in_crawl AS step, lead(fetched_at) OVER in_crawl AS next_at,
           row_number() OVER (PARTITION BY crawl_id, failed ORDER BY fetched_at, fetch_id) AS alike
    FROM requests
    WINDOW in_crawl AS (PARTITION BY crawl_id ORDER BY fetched_at, fetch_id)
)
SELECT crawl_id,
       first(fetch_id ORDER BY step) AS first_fetch_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS failures,
       count(*) FILTER (http_status IN (403, 429, 503)) AS refused,
       last(next_at ORDER BY step) AS recovered_at
FROM runs
WHERE failed
GROUP BY crawl_id, step - alike
HAVING failures >= 3
