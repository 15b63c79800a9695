-- Each video's whole chart career.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
)
SELECT video_id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       count(DISTINCT ingestion_date) AS days_trending, count(DISTINCT country_code) AS countries,
       count(*) AS chart_slots, count(*) FILTER (rank = 1) AS first_places, min(rank) AS best_rank,
       first(ingestion_date ORDER BY rank, ingestion_date, country_code) AS best_date,
       first(country_code ORDER BY rank, ingestion_date, country_code) AS best_country,
       max(view_count) AS peak_views, first(title ORDER BY ingestion_date DESC, country_code) AS latest_title
FROM used
GROUP BY ALL
