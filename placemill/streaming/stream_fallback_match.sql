-- Each failed plain request of a collector with its first browser request within ten minutes.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
SELECT failure.fetch_id, failure.crawl_id, failure.url,
       fallback.fetch_id AS fallback_fetch_id,
       CASE WHEN fallback.fetch_id IS NULL THEN 'no_fallback'
            WHEN fallback.body IS NULL THEN 'failed_again'
            ELSE 'recovered' END AS outcome
FROM fetch_log AS failure
JOIN crawls USING (crawl_id)
LEFT JOIN fetch_log AS fallback
       ON fallback.client = 'browser'
      AND fallback.crawl_id = failure.crawl_id
      AND fallback.url = failure.url
      AND epoch_us(fallback.fetched_at) - epoch_us(failure.fetched_at) BETWEEN 0 AND 600000000
WHERE kind = 'collect' AND failure.client = 'http'
  AND (failure.http_status IS DISTINCT FROM 200
       OR failure.body IS NULL
       OR failure.error_kind IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY failure.fetch_id ORDER BY fallback.fetched_at, fallback.fetch_id) = 1
