-- Every unbroken stay in a country's successive charts.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
charts AS (
    SELECT *, row_number() OVER w AS chart_no, lag(ingestion_date) OVER w AS previous_date,
           lead(ingestion_date) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT country_code, ingestion_date FROM used)
    WINDOW w AS (PARTITION BY country_code ORDER BY ingestion_date)
),
placed AS (
    SELECT *, chart_no - row_number() OVER (PARTITION BY country_code, video_id ORDER BY ingestion_date) AS stay
    FROM used JOIN charts USING (country_code, ingestion_date)
)
SELECT country_code, video_id,
       CAST(row_number() OVER (PARTITION BY country_code, video_id ORDER BY min(ingestion_date)) AS INTEGER) AS streak_no,
       min(ingestion_date) AS start_date, max(ingestion_date) AS end_date, count(*) AS charts,
       min(rank) AS best_rank, bool_or(is_last) AS is_ongoing
FROM placed
GROUP BY country_code, video_id, stay
