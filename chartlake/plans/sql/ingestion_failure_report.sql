-- Every requested country that failed in a run, beside the totals of that run.
WITH landed AS (
    SELECT DISTINCT ingestion_timestamp, country_code, http_status, true AS answered,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM chart_responses
),
attempts AS (
    SELECT *,
           CASE WHEN answered IS NULL THEN 'missing'
                WHEN http_status IS NULL THEN 'network_error'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN document IS NULL THEN 'corrupt' END AS failure,
           CASE WHEN json_type(document, '$.error.message') = 'VARCHAR' THEN document ->> '$.error.message' END AS message
    FROM (SELECT * FROM (SELECT DISTINCT ingestion_timestamp FROM chart_responses), countries)
    LEFT JOIN landed USING (ingestion_timestamp, country_code)
)
SELECT ingestion_timestamp, country_code, country_name, failure, http_status,
       coalesce(nullif(message, ''), failure) AS error,
       count(*) OVER run AS countries_requested,
       count(*) FILTER (failure IS NULL) OVER run AS countries_successful,
       count(failure) OVER run AS countries_failed,
       coalesce(sum(json_array_length(document, '$.items')) FILTER (failure IS NULL) OVER run, 0)::BIGINT AS total_videos
FROM attempts
WINDOW run AS (PARTITION BY ingestion_timestamp)
QUALIFY failure IS NOT NULL
