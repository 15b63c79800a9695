-- The requested countries and run dates without any good response.
WITH landed AS (
    SELECT DISTINCT ingestion_timestamp, country_code, http_status,
           CASE WHEN http_status IS NULL THEN 'network_error'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END THEN 'good'
                ELSE 'corrupt' END AS status,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body, '$.error.message') = 'VARCHAR' THEN nullif(body ->> '$.error.message', '') END
           END AS error
    FROM chart_responses
),
attempts AS (
    SELECT *, CAST(ingestion_timestamp AS DATE) AS ingestion_date
    FROM (SELECT * FROM (SELECT DISTINCT ingestion_timestamp FROM chart_responses), countries)
    LEFT JOIN landed USING (ingestion_timestamp, country_code)
)
SELECT country_code, ingestion_date, count(*) OVER chart AS attempts,
       coalesce(status, 'missing') AS last_status, http_status AS last_http_status,
       error AS last_error,
       CASE WHEN http_status = 429
                 OR regexp_matches(error, '(?i)allowance|quota|rate.?limit|daily.?limit|too many requests') THEN 'later'
            WHEN http_status BETWEEN 400 AND 499 AND http_status <> 408 THEN 'never'
            ELSE 'now' END AS retry,
       retry <> 'never' AS is_retryable
FROM attempts
WINDOW chart AS (PARTITION BY country_code, ingestion_date)
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER chart
    AND count(*) FILTER (status = 'good') OVER chart = 0
