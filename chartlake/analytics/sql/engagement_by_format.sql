-- Likes and comments per view, from each video's latest fact.
WITH latest AS (
    SELECT * FROM fact_video_trending JOIN dim_video USING (video_key) JOIN dim_category USING (category_key)
    QUALIFY row_number() OVER (PARTITION BY video_key ORDER BY ingestion_date DESC, country_key, date_key DESC) = 1
)
SELECT category_id,
       CASE WHEN duration_seconds <= 0 THEN 'unknown' WHEN duration_seconds <= 60 THEN 'short'
            WHEN duration_seconds <= 1200 THEN 'medium' ELSE 'long' END AS length_band,
       count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
       sum(like_count) FILTER (view_count > 0)
           / sum(view_count) FILTER (view_count > 0 AND like_count IS NOT NULL) AS like_rate,
       sum(comment_count) FILTER (view_count > 0)
           / sum(view_count) FILTER (view_count > 0 AND comment_count IS NOT NULL) AS comment_rate,
       count(*) - count(like_count) AS hidden_likes
FROM latest
GROUP BY ALL
