-- Per run, the requested countries that succeeded and failed.
WITH landed AS (
    SELECT ingestion_timestamp, country_code, http_status, count(*) AS copies,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN json_valid(body) THEN CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT) END AS items
    FROM chart_responses
    GROUP BY ALL
),
requested AS (
    SELECT * FROM (SELECT DISTINCT ingestion_timestamp FROM chart_responses), (SELECT country_code FROM countries)
),
outcomes AS (
    SELECT *, coalesce(http_status = 200 AND is_object, false) AS succeeded
    FROM requested LEFT JOIN landed USING (ingestion_timestamp, country_code)
)
SELECT ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date,
       count(country_code) AS countries_requested,
       count(*) FILTER (succeeded) AS countries_successful,
       count(*) FILTER (NOT succeeded) AS countries_failed,
       CAST(coalesce(sum(items) FILTER (succeeded), 0) AS BIGINT) AS total_videos,
       coalesce(string_agg(country_code, ',' ORDER BY country_code) FILTER (succeeded), '') AS successful_countries,
       coalesce(string_agg(country_code, ',' ORDER BY country_code) FILTER (NOT succeeded), '') AS failed_countries
FROM (SELECT DISTINCT ingestion_timestamp FROM chart_responses)
LEFT JOIN outcomes USING (ingestion_timestamp)
GROUP BY ALL
