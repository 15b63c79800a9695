-- The readings that fell or surged.
WITH readings AS (
    SELECT video_id, ingestion_date, max(view_count) AS views
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL AND view_count IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(ingestion_date) OVER w AS previous_date, lag(views) OVER w AS previous_views,
           CAST(views AS HUGEINT) - previous_views AS gain, ingestion_date - previous_date AS span
    FROM readings
    WINDOW w AS (PARTITION BY video_id ORDER BY ingestion_date)
),
judged AS (
    SELECT video_id, ingestion_date,
           CASE WHEN 100 * CAST(views AS HUGEINT) < 99 * CAST(previous_views AS HUGEINT) THEN 'drop'
                WHEN lag(gain) OVER w > 0 AND gain * lag(span) OVER w > 5 * lag(gain) OVER w * span THEN 'surge' END AS kind,
           views, previous_date, previous_views, gain / span AS pace
    FROM steps
    WINDOW w AS (PARTITION BY video_id ORDER BY ingestion_date)
)
SELECT * FROM judged WHERE kind IS NOT NULL
