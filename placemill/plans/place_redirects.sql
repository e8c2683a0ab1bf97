-- Where the latest redirects lead from each place; a path that meets itself loops.
-- DuckDB SQL; the tests compare the Spark job of the same name with it.
WITH RECURSIVE requests AS (
    SELECT try_cast(regexp_extract(url, '/firm/([0-9]*)', 1) AS BIGINT) AS asked,
           try_cast(regexp_extract(final_url, '/firm/([0-9]*)', 1) AS BIGINT) AS answered,
           fetched_at, fetch_id
    FROM fetch_log
), moves AS (
    SELECT asked, last(answered ORDER BY fetched_at, fetch_id) AS successor
    FROM requests
    WHERE asked != answered
    GROUP BY asked
), paths AS (
    SELECT place_id, place_id AS reached, [place_id] AS visited
    FROM (SELECT asked FROM requests UNION SELECT answered FROM requests) AS places (place_id)
    WHERE place_id IS NOT NULL
    UNION ALL
    SELECT place_id, successor, list_append(visited, successor)
    FROM paths
    JOIN moves ON asked = reached
    WHERE NOT list_contains(visited, successor)
)
SELECT place_id,
       if(successor IS NULL, reached, NULL) AS current_id,
       if(successor IS NULL, CAST(len(visited) - 1 AS INTEGER), NULL) AS hops,
       successor IS NOT NULL AS loops
FROM paths
LEFT JOIN moves ON asked = reached
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY len(visited) DESC) = 1
