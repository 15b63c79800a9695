-- Each chart's first 50 videos in order.
WITH leading_rows AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_code, ingestion_date ORDER BY rank, video_id) <= 50
)
SELECT country_code, ingestion_date, count(*) AS video_count,
       string_agg(video_id, ',' ORDER BY rank, video_id) AS video_ids,
       string_agg(CAST(rank AS VARCHAR), ',' ORDER BY rank, video_id) AS ranks,
       first(title ORDER BY rank, video_id) AS top_title
FROM leading_rows
GROUP BY ALL
