-- The violations of each invariant of the star schema.
WITH checks AS (
    SELECT 'orphan_date' AS check_name, count(*) AS violations FROM fact_video_trending ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'orphan_video', count(*) FROM fact_video_trending ANTI JOIN dim_video USING (video_key)
    UNION ALL SELECT 'orphan_channel', count(*) FROM fact_video_trending ANTI JOIN dim_channel USING (channel_key)
    UNION ALL SELECT 'orphan_category', count(*) FROM fact_video_trending ANTI JOIN dim_category USING (category_key)
    UNION ALL SELECT 'orphan_country', count(*) FROM fact_video_trending ANTI JOIN dim_country USING (country_key)
    UNION ALL SELECT 'date_mismatch', count(*) FROM fact_video_trending JOIN dim_date USING (date_key)
              WHERE full_date <> ingestion_date
    UNION ALL SELECT 'outside_version', count(*) FROM fact_video_trending JOIN dim_channel USING (channel_key)
              WHERE ingestion_date < valid_from OR ingestion_date > valid_to
    UNION ALL SELECT 'current_versions', count(*)
              FROM (SELECT channel_id FROM dim_channel GROUP BY ALL HAVING count(*) FILTER (is_current) <> 1)
    UNION ALL SELECT 'reversed_interval', count(*) FROM dim_channel WHERE valid_to < valid_from
    UNION ALL SELECT 'overlapping_versions', count(*) FROM dim_channel a JOIN dim_channel b USING (channel_id)
              WHERE a.channel_key < b.channel_key
                AND greatest(a.valid_from, b.valid_from) <= least(a.valid_to, b.valid_to, DATE '9999-12-31')
    UNION ALL SELECT 'unused_video', count(*) FROM dim_video ANTI JOIN fact_video_trending USING (video_key)
)
SELECT *, violations = 0 AS passed FROM checks
