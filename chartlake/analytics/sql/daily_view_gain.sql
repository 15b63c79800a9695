-- Views gained per video and calendar day.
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
)
SELECT video_id, previous_date + CAST(step AS INTEGER) AS day, CASE WHEN step = span THEN views END AS views,
       gain / span AS views_gained, span > 1 AS is_estimated
FROM (SELECT *, unnest(generate_series(1, span)) AS step FROM steps)
