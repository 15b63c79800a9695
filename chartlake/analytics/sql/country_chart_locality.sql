-- The share of each country's weekly chart slots whose video charts nowhere else that week.
WITH slots AS (
    SELECT country_code, video_id, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start,
           count(DISTINCT country_code) OVER (PARTITION BY video_id, week_start) AS reach
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
)
SELECT country_code, week_start, count(*) AS chart_slots, count(DISTINCT video_id) AS videos,
       count(DISTINCT video_id) FILTER (reach = 1) AS local_videos,
       count(*) FILTER (reach = 1) / count(*) AS local_share, avg(reach) AS mean_reach
FROM slots
GROUP BY ALL
