-- The first ten entries of each country's latest chart.
WITH latest AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY country_code)
)
SELECT country_code,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY rank, ingestion_timestamp DESC, video_id) AS INTEGER) AS position,
       ingestion_date, video_id, title, rank, view_count
FROM latest
QUALIFY position <= 10
