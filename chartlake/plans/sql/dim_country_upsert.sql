-- The stored country dimension, plus Silver's unseen members as first seen.
WITH unseen AS (
    SELECT * FROM silver_videos
    WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM dim_country)
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY ingestion_date NULLS LAST, ingestion_timestamp, country_name) = 1
)
SELECT * FROM dim_country
UNION ALL
SELECT (SELECT coalesce(max(country_key), 0) FROM dim_country) + row_number() OVER (ORDER BY country_code),
       country_code, country_name, 'MENA'
FROM unseen
