-- The newest good response of every URL.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
SELECT url, fetch_id, crawl_id, fetched_at, length(body) AS body_chars
FROM fetch_log
WHERE error_kind IS NULL AND body IS NOT NULL AND (client = 'browser' OR http_status < 400)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
