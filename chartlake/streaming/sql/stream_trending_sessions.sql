-- Each video's observations, split at pauses of more than 36 hours.
WITH paused AS (
    SELECT *, epoch_us(ingestion_timestamp)
        - lag(epoch_us(ingestion_timestamp)) OVER (PARTITION BY video_id ORDER BY ingestion_timestamp) AS pause
    FROM silver_videos
    WHERE video_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 36 * 3600e6) OVER (PARTITION BY video_id ORDER BY ingestion_timestamp) AS session_no
    FROM paused
)
SELECT video_id, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
       count(*) AS chart_slots, min(rank) AS best_rank, max(view_count) AS peak_views
FROM numbered
GROUP BY video_id, session_no
