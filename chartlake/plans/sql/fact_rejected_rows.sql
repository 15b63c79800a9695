-- The Silver rows that lack an id or a date.
SELECT video_id, country_code, ingestion_date, channel_id, category_id, rank,
       concat_ws(',', CASE WHEN video_id IS NULL THEN 'video_id' END,
                      CASE WHEN channel_id IS NULL THEN 'channel_id' END,
                      CASE WHEN category_id IS NULL THEN 'category_id' END,
                      CASE WHEN ingestion_date IS NULL THEN 'ingestion_date' END) AS missing_keys
FROM silver_videos
WHERE video_id IS NULL OR channel_id IS NULL OR category_id IS NULL OR ingestion_date IS NULL
