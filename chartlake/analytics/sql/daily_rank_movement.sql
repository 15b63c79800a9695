-- Each entry against the country's previous chart.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
charts AS (
    SELECT *, row_number() OVER w AS chart_no, lag(ingestion_date) OVER w AS previous_date,
           lead(ingestion_date) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT country_code, ingestion_date FROM used)
    WINDOW w AS (PARTITION BY country_code ORDER BY ingestion_date)
)
SELECT u.country_code, u.ingestion_date, u.video_id, u.rank, previous_date, p.rank AS previous_rank,
       p.rank - u.rank AS places_gained,
       CASE WHEN p.rank > u.rank THEN 'up' WHEN p.rank < u.rank THEN 'down' WHEN p.rank = u.rank THEN 'same'
            WHEN u.ingestion_date > min(u.ingestion_date) OVER (PARTITION BY u.country_code, u.video_id) THEN 're_entry'
            ELSE 'new' END AS movement
FROM used u
JOIN charts USING (country_code, ingestion_date)
LEFT JOIN used p ON p.country_code = u.country_code AND p.video_id = u.video_id AND p.ingestion_date = previous_date
