-- The outcomes of each client's requests in ten-minute windows.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH requests AS (
    SELECT DISTINCT fetch_id, client, elapsed_ms,
           to_timestamp(epoch_us(fetched_at) // 600000000 * 600) AS window_start,
           CASE WHEN error_kind = 'timeout' THEN 'timeout'
                WHEN http_status IN (403, 429, 503) THEN 'refused'
                WHEN error_kind IS NOT NULL OR http_status >= 400 OR body IS NULL THEN 'failure'
                ELSE 'success' END AS outcome
    FROM fetch_log
)
SELECT window_start, client,
       count(*) AS requests,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'refused') AS refused,
       count(*) FILTER (outcome = 'failure') AS other_failures,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM requests
GROUP BY ALL
