-- The outcome for every requested or responding country in every run.
WITH landed AS (
    SELECT ingestion_timestamp, country_code, http_status, count(*) AS copies,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN json_valid(body) THEN CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT) END AS items
    FROM chart_responses
    GROUP BY ALL
),
requested AS (
    SELECT * FROM (SELECT DISTINCT ingestion_timestamp FROM chart_responses), (SELECT country_code FROM countries)
)
SELECT ingestion_timestamp, country_code,
       CASE WHEN country_code NOT IN (SELECT country_code FROM countries) THEN 'unlisted'
            WHEN landed.copies IS NULL THEN 'missing'
            WHEN http_status IS NULL THEN 'network_error'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_object THEN 'corrupt'
            WHEN items = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(landed.copies, 0) AS copies, http_status,
       CASE WHEN country_name IS NOT NULL AND http_status = 200 AND is_object THEN items END AS video_count
FROM requested
FULL JOIN landed USING (ingestion_timestamp, country_code)
LEFT JOIN countries USING (country_code)
