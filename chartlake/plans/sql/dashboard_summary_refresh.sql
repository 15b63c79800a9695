-- The weekly summary of Gold's entries, with Silver's dates in place of the stored ones.
WITH loaded AS (SELECT DISTINCT ingestion_date FROM silver_videos WHERE ingestion_date IS NOT NULL),
stored AS (
    SELECT ingestion_date, country_code, channel_id, video_id, rank
    FROM fact_video_trending
    JOIN dim_video USING (video_key) JOIN dim_channel USING (channel_key) JOIN dim_country USING (country_key)
),
entries AS (
    SELECT * FROM stored ANTI JOIN loaded USING (ingestion_date)
    UNION ALL
    SELECT ingestion_date, country_code, channel_id, video_id, rank
    FROM silver_videos
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL AND ingestion_date IS NOT NULL
),
summary AS (
    SELECT date_trunc('week', ingestion_date)::DATE AS week_start, country_code, channel_id, count(*) AS chart_slots,
           count(DISTINCT video_id) AS videos, count(DISTINCT ingestion_date) AS days, min(rank) AS best_rank
    FROM entries GROUP BY ALL
),
previous AS (
    SELECT date_trunc('week', ingestion_date)::DATE AS week_start, country_code, channel_id, count(*) AS slots
    FROM stored GROUP BY ALL
)
SELECT summary.*, coalesce(slots, 0) AS previous_slots,
       week_start IN (SELECT date_trunc('week', ingestion_date) FROM loaded) AS refreshed
FROM summary LEFT JOIN previous USING (week_start, country_code, channel_id)
