-- How often each kind of failure was mended by the next request, by the wait before it.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH requests AS (
    SELECT DISTINCT crawl_id, url, fetched_at, fetch_id,
           CASE WHEN error_kind IS NOT NULL THEN error_kind
                WHEN http_status IN (403, 429, 503) THEN 'refused'
                WHEN http_status >= 500 THEN 'server_error'
                WHEN http_status >= 400 THEN 'client_error'
                WHEN http_status IS NULL OR body IS NULL THEN 'no_answer'
                ELSE 'none' END AS failure
    FROM fetch_log
    WHERE client = 'http'
), retries AS (
    SELECT failure, lead(failure) OVER at_url AS next_failure,
           (lead(epoch_us(fetched_at)) OVER at_url - epoch_us(fetched_at)) / 1e6 AS waited
    FROM requests
    WINDOW at_url AS (PARTITION BY crawl_id, url ORDER BY fetched_at, fetch_id)
)
SELECT failure,
       CASE WHEN waited IS NULL THEN 'not_retried'
            WHEN waited < 60 THEN 'under_a_minute'
            WHEN waited < 600 THEN 'under_ten_minutes'
            WHEN waited < 3600 THEN 'under_an_hour'
            ELSE 'longer' END AS wait,
       count(*) AS failures,
       count(*) FILTER (next_failure = 'none') AS recovered,
       recovered / failures AS recovered_share
FROM retries
WHERE failure != 'none'
GROUP BY failure, wait
