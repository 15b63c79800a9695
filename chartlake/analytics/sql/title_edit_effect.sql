-- Each change of title, with the daily view gain just before and just after it.
WITH days AS (
    SELECT video_id, ingestion_date, max(view_count) AS views,
           first(title ORDER BY ingestion_timestamp DESC, country_code) AS title,
           row_number() OVER (PARTITION BY video_id ORDER BY ingestion_date) AS n
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL AND view_count IS NOT NULL
    GROUP BY video_id, ingestion_date
),
steps AS (
    SELECT b.video_id, b.n, b.ingestion_date, a.title AS old_title, b.title AS new_title,
           a.title IS DISTINCT FROM b.title AS is_edit,
           (CAST(b.views AS HUGEINT) - a.views) / (b.ingestion_date - a.ingestion_date) AS pace
    FROM days a JOIN days b ON b.video_id = a.video_id AND b.n = a.n + 1
)
SELECT e.video_id, e.ingestion_date, e.old_title, e.new_title, earlier.pace AS pace_before, later.pace AS pace_after
FROM steps e
LEFT JOIN steps earlier ON earlier.video_id = e.video_id AND earlier.n = e.n - 1 AND NOT earlier.is_edit
LEFT JOIN steps later ON later.video_id = e.video_id AND later.n = e.n + 1 AND NOT later.is_edit
WHERE e.is_edit
