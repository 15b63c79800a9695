-- Each channel's last seven days against the seven before.
WITH used AS (
    SELECT * FROM silver_videos WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
),
counted AS (
    SELECT d.channel_id, d.day AS ingestion_date, count(*) FILTER (u.ingestion_date = d.day) AS chart_slots,
           count(*) FILTER (u.ingestion_date > d.day - 7) AS slots_7d,
           count(DISTINCT video_id) FILTER (u.ingestion_date > d.day - 7) AS videos_7d,
           count(*) FILTER (u.ingestion_date <= d.day - 7) AS slots_prior_7d
    FROM (SELECT DISTINCT channel_id, ingestion_date AS day FROM used) d
    JOIN used u ON u.channel_id = d.channel_id AND u.ingestion_date BETWEEN d.day - 13 AND d.day
    GROUP BY d.channel_id, d.day
)
SELECT *, slots_7d / nullif(slots_prior_7d, 0) AS momentum FROM counted
