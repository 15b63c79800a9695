-- Each table's size before and after an incremental load.
WITH daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, ingestion_date ORDER BY ingestion_timestamp DESC, channel_name DESC NULLS LAST
    ) = 1
),
newest AS (
    SELECT * FROM dim_channel WHERE is_current
    QUALIFY channel_key = max(channel_key) OVER (PARTITION BY channel_id)
),
later AS (
    SELECT d.*, n.channel_key IS NOT NULL AS had_current,
           coalesce(
               lag(coalesce(d.channel_name, '')) OVER (PARTITION BY d.channel_id ORDER BY day),
               CASE WHEN n.channel_key IS NOT NULL THEN coalesce(n.channel_name, '') END
           ) AS name_before
    FROM daily d LEFT JOIN newest n ON n.channel_id = d.channel_id
    WHERE n.channel_key IS NULL OR day > n.valid_from
),
opened AS (
    SELECT (SELECT coalesce(max(channel_key), 0) FROM dim_channel)
               + row_number() OVER (ORDER BY had_current DESC, channel_id, day) AS channel_key,
           channel_id, channel_name,
           CASE WHEN name_before IS NULL THEN (SELECT min(ingestion_date) FROM silver_videos) ELSE day END AS valid_from,
           lead(day) OVER w - 1 AS valid_to, lead(day) OVER w IS NULL AS is_current
    FROM later
    WHERE name_before IS DISTINCT FROM coalesce(channel_name, '')
    WINDOW w AS (PARTITION BY channel_id ORDER BY day)
),
versions AS (
    SELECT channel_key, channel_id, channel_name, valid_from,
           CASE WHEN is_current AND changed_on IS NOT NULL THEN changed_on - 1 ELSE valid_to END AS valid_to,
           is_current AND changed_on IS NULL AS is_current
    FROM dim_channel
    LEFT JOIN (SELECT channel_id, min(valid_from) AS changed_on FROM opened GROUP BY ALL) USING (channel_id)
    UNION ALL
    SELECT * FROM opened
),
video_keys AS (
    SELECT video_key, video_id FROM dim_video
    UNION ALL
    SELECT (SELECT coalesce(max(video_key), 0) FROM dim_video) + row_number() OVER (ORDER BY video_id), video_id
    FROM (SELECT video_id FROM silver_videos WHERE video_id IS NOT NULL EXCEPT SELECT video_id FROM dim_video)
),
category_keys AS (
    SELECT category_key, category_id FROM dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category) + row_number() OVER (ORDER BY category_id), category_id
    FROM (SELECT category_id FROM silver_videos WHERE category_id IS NOT NULL EXCEPT SELECT category_id FROM dim_category)
),
country_keys AS (
    SELECT country_key, country_code FROM dim_country
    UNION ALL
    SELECT (SELECT coalesce(max(country_key), 0) FROM dim_country) + row_number() OVER (ORDER BY country_code), country_code
    FROM (SELECT country_code FROM silver_videos WHERE country_code IS NOT NULL EXCEPT SELECT country_code FROM dim_country)
),
calendar AS (
    SELECT full_date FROM dim_date UNION SELECT ingestion_date FROM silver_videos
),
facts AS (
    SELECT * FROM fact_video_trending
    WHERE ingestion_date NOT IN (SELECT ingestion_date FROM silver_videos WHERE ingestion_date IS NOT NULL)
    UNION ALL
    SELECT coalesce(date_key, CAST(strftime(ingestion_date, '%Y%m%d') AS BIGINT)), video_key, max(channel_key),
           category_key, country_key, rank, view_count, like_count, comment_count, ingestion_timestamp, ingestion_date
    FROM silver_videos s
    JOIN video_keys USING (video_id)
    JOIN category_keys USING (category_id)
    JOIN country_keys USING (country_code)
    JOIN versions v ON v.channel_id = s.channel_id AND ingestion_date BETWEEN valid_from AND coalesce(valid_to, ingestion_date)
    LEFT JOIN dim_date ON full_date = ingestion_date
    GROUP BY ALL
)
SELECT 'silver_videos' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM silver_videos
UNION ALL SELECT 'dim_video', count(*), (SELECT count(*) FROM video_keys) FROM dim_video
UNION ALL SELECT 'dim_channel', count(*), (SELECT count(*) FROM versions) FROM dim_channel
UNION ALL SELECT 'dim_category', count(*), (SELECT count(*) FROM category_keys) FROM dim_category
UNION ALL SELECT 'dim_country', count(*), (SELECT count(*) FROM country_keys) FROM dim_country
UNION ALL SELECT 'dim_date', count(*), (SELECT count(full_date) FROM calendar) FROM dim_date
UNION ALL SELECT 'fact_video_trending', count(*), (SELECT count(*) FROM facts) FROM fact_video_trending
