-- The stored category dimension, plus Silver's unseen members as first seen.
WITH unseen AS (
    SELECT * FROM silver_videos
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category)
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY ingestion_date NULLS LAST, ingestion_timestamp, category_name) = 1
)
SELECT * FROM dim_category
UNION ALL
SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category) + row_number() OVER (ORDER BY category_id),
       category_id, category_name
FROM unseen
