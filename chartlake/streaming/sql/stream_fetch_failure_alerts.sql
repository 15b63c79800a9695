-- Each country's spells of two or more failed responses in a row.
WITH outcomes AS (
    SELECT DISTINCT country_code, ingestion_timestamp, http_status,
           http_status IS NOT DISTINCT FROM 200
               AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS succeeded
    FROM chart_responses
),
failed AS (
    SELECT *, (
        SELECT min(ingestion_timestamp) FROM outcomes o
        WHERE o.succeeded AND o.country_code = f.country_code AND o.ingestion_timestamp > f.ingestion_timestamp
    ) AS recovered_at
    FROM outcomes f
    WHERE NOT succeeded
)
SELECT country_code, min(ingestion_timestamp) AS first_failure, max(ingestion_timestamp) AS last_failure,
       count(*) AS failures, last(http_status ORDER BY ingestion_timestamp) AS last_status, recovered_at
FROM failed
GROUP BY ALL
HAVING count(*) >= 2
