-- The versions of each video's attributes.
WITH daily AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, ingestion_date ORDER BY ingestion_timestamp DESC, country_code) = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1 AS is_first, concat_ws(',',
        CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
        CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
        CASE WHEN category_id IS DISTINCT FROM lag(category_id) OVER w THEN 'category_id' END,
        CASE WHEN duration_seconds IS DISTINCT FROM lag(duration_seconds) OVER w THEN 'duration_seconds' END,
        CASE WHEN definition IS DISTINCT FROM lag(definition) OVER w THEN 'definition' END,
        CASE WHEN caption IS DISTINCT FROM lag(caption) OVER w THEN 'caption' END
    ) AS changes
    FROM daily
    WINDOW w AS (PARTITION BY video_id ORDER BY ingestion_date)
)
SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS version, ingestion_date AS valid_from,
       lead(ingestion_date) OVER w - 1 AS valid_to, title, category_id,
       CASE WHEN NOT is_first THEN changes END AS changed_attributes
FROM compared
WHERE is_first OR changes <> ''
WINDOW w AS (PARTITION BY video_id ORDER BY ingestion_date)
