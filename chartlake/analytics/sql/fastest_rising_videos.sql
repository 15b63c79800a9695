-- The ten videos in each chart with the largest gain since the day before.
WITH readings AS (
    SELECT video_id, ingestion_date, max(view_count) AS views
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL AND view_count IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, s.ingestion_date,
       CAST(row_number() OVER (
           PARTITION BY country_code, s.ingestion_date ORDER BY r.views - p.views DESC, rank, s.video_id
       ) AS INTEGER) AS position,
       s.video_id, rank, r.views - p.views AS views_gained
FROM silver_videos s
JOIN readings r ON r.video_id = s.video_id AND r.ingestion_date = s.ingestion_date
JOIN readings p ON p.video_id = s.video_id AND p.ingestion_date = s.ingestion_date - 1
WHERE r.views > p.views
QUALIFY position <= 10
