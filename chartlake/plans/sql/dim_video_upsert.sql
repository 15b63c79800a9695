-- The stored video dimension, plus Silver's unseen members as first seen.
WITH unseen AS (
    SELECT * FROM silver_videos
    WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM dim_video)
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_date NULLS LAST, country_code) = 1
)
SELECT * FROM dim_video
UNION ALL
SELECT (SELECT coalesce(max(video_key), 0) FROM dim_video) + row_number() OVER (ORDER BY video_id),
       video_id, title, description, published_at, duration_seconds, definition, caption
FROM unseen
