-- The fact of a star schema built from Silver alone.
WITH daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, ingestion_date ORDER BY ingestion_timestamp DESC, channel_name DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY coalesce(channel_name, '')
        IS DISTINCT FROM lag(coalesce(channel_name, '')) OVER (PARTITION BY channel_id ORDER BY day)
),
versions AS (
    SELECT row_number() OVER (ORDER BY channel_id, day) AS channel_key, channel_id, day AS valid_from,
           lead(day) OVER (PARTITION BY channel_id ORDER BY day) - 1 AS valid_to
    FROM starts
),
video_keys AS (
    SELECT video_id, row_number() OVER (ORDER BY video_id) AS video_key
    FROM (SELECT DISTINCT video_id FROM silver_videos WHERE video_id IS NOT NULL)
),
category_keys AS (
    SELECT category_id, row_number() OVER (ORDER BY category_id) AS category_key
    FROM (SELECT DISTINCT category_id FROM silver_videos WHERE category_id IS NOT NULL)
),
country_keys AS (
    SELECT country_code, row_number() OVER (ORDER BY country_code) AS country_key
    FROM (SELECT DISTINCT country_code FROM silver_videos WHERE country_code IS NOT NULL)
)
SELECT CAST(strftime(ingestion_date, '%Y%m%d') AS BIGINT) AS date_key, video_key, channel_key, category_key, country_key,
       rank, view_count, like_count, comment_count, ingestion_timestamp, ingestion_date
FROM silver_videos s
JOIN video_keys USING (video_id)
JOIN category_keys USING (category_id)
JOIN country_keys USING (country_code)
JOIN versions v ON v.channel_id = s.channel_id AND ingestion_date BETWEEN valid_from AND coalesce(valid_to, ingestion_date)
