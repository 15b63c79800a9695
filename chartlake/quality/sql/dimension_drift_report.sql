-- The stored attributes that differ in their member's latest Silver row.
WITH videos AS (
    SELECT d.video_id AS member_id, d AS frozen, s AS latest
    FROM dim_video d JOIN silver_videos s ON s.video_id = d.video_id
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY ingestion_date DESC NULLS LAST, country_code DESC) = 1
),
compared AS (
    SELECT 'dim_video' AS table_name, member_id, 'title' AS attribute,
           frozen.title AS stored_value, latest.title AS latest_value FROM videos
    UNION ALL SELECT 'dim_video', member_id, 'description', frozen.description, latest.description FROM videos
    UNION ALL SELECT 'dim_video', member_id, 'definition', frozen.definition, latest.definition FROM videos
    UNION ALL SELECT 'dim_video', member_id, 'caption', frozen.caption, latest.caption FROM videos
    UNION ALL
    SELECT 'dim_video', member_id, 'duration_seconds',
           CAST(frozen.duration_seconds AS VARCHAR), CAST(latest.duration_seconds AS VARCHAR) FROM videos
    UNION ALL
    SELECT 'dim_category', category_id, 'category_name', d.category_name, s.category_name
    FROM dim_category d JOIN silver_videos s USING (category_id)
    QUALIFY row_number() OVER (
        PARTITION BY category_id ORDER BY ingestion_date DESC NULLS LAST, ingestion_timestamp DESC, s.category_name DESC) = 1
    UNION ALL
    SELECT 'dim_country', country_code, 'country_name', d.country_name, s.country_name
    FROM dim_country d JOIN silver_videos s USING (country_code)
    QUALIFY row_number() OVER (
        PARTITION BY country_code ORDER BY ingestion_date DESC NULLS LAST, ingestion_timestamp DESC, s.country_name DESC) = 1
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM latest_value
