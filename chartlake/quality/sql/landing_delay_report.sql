-- Per day, how late responses landed and how many were overtaken.
WITH landed AS (
    SELECT DISTINCT country_code, ingestion_timestamp, landed_at FROM chart_responses
),
delays AS (
    SELECT *, (epoch_us(landed_at) - epoch_us(ingestion_timestamp)) / 1e6 AS delay, EXISTS (
        SELECT 1 FROM landed o
        WHERE o.country_code = r.country_code AND o.ingestion_timestamp > r.ingestion_timestamp AND o.landed_at < r.landed_at
    ) AS is_overtaken
    FROM landed r
)
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, count(*) AS responses,
       count(*) FILTER (delay > 3600) AS late_responses, count(*) FILTER (is_overtaken) AS overtaken,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
