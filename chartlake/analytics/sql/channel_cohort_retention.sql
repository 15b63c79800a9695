-- The channels of each weekly cohort that chart in the weeks after.
WITH used AS (
    SELECT * FROM silver_videos WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
),
active AS (
    SELECT DISTINCT channel_id, CAST(date_trunc('week', ingestion_date) AS DATE) AS week FROM used
),
grid AS (
    SELECT *, CAST(unnest(generate_series(0, ((SELECT max(week) FROM active) - cohort_week) // 7)) AS INTEGER) AS weeks_since
    FROM (SELECT channel_id, min(week) AS cohort_week FROM active GROUP BY ALL)
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(a.week) AS active_channels,
       count(a.week) / count(*) AS retention
FROM grid g LEFT JOIN active a ON a.channel_id = g.channel_id AND a.week = cohort_week + 7 * weeks_since
GROUP BY ALL
