-- The places that a crawl saved under more than one list number.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
SELECT crawl_id,
       try_cast(regexp_extract(url, '/firm/([0-9]*)', 1) AS BIGINT) AS place_id,
       count(DISTINCT id) AS copies,
       count(DISTINCT url) AS url_variants,
       min(id) AS first_id,
       max(id) AS last_id
FROM page_metadata
WHERE place_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
