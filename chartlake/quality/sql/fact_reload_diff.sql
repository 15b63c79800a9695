-- How the facts of the re-sent dates would change.
WITH old_rows AS (
    SELECT * FROM fact_video_trending JOIN dim_video USING (video_key) JOIN dim_country USING (country_key)
),
new_rows AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL
)
SELECT ingestion_date, country_code, video_id,
       CASE WHEN o.rank IS NULL THEN 'added'
            WHEN n.rank IS NULL THEN 'removed'
            WHEN o.rank <> n.rank OR o.view_count IS DISTINCT FROM n.view_count OR o.like_count IS DISTINCT FROM n.like_count
                 OR o.comment_count IS DISTINCT FROM n.comment_count THEN 'updated'
            ELSE 'same' END AS change,
       o.rank AS old_rank, n.rank AS new_rank, n.view_count - o.view_count AS view_change
FROM old_rows o FULL JOIN new_rows n USING (ingestion_date, country_code, video_id)
WHERE ingestion_date IN (SELECT ingestion_date FROM silver_videos INTERSECT SELECT ingestion_date FROM fact_video_trending)
