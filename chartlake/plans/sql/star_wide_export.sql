-- Every fact with the attributes of its dimensions.
WITH newest AS (
    SELECT * FROM dim_channel WHERE is_current
    QUALIFY channel_key = max(channel_key) OVER (PARTITION BY channel_id)
)
SELECT date_key, video_key, country_key, ingestion_date, day_name, week, country_code, country_name, region,
       video_id, title, published_at, duration_seconds, c.channel_id, c.channel_name,
       n.channel_name AS current_channel_name, category_name, rank, view_count, like_count, comment_count
FROM fact_video_trending
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_video USING (video_key)
LEFT JOIN dim_category USING (category_key)
LEFT JOIN dim_country USING (country_key)
LEFT JOIN dim_channel c USING (channel_key)
LEFT JOIN newest n ON n.channel_id = c.channel_id
