-- The runs of days on which a listed country has no chart.
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM silver_videos
),
missing AS (
    SELECT country_code, day, day - CAST(row_number() OVER (PARTITION BY country_code ORDER BY day) AS INTEGER) AS gap,
           NOT EXISTS (SELECT 1 FROM silver_videos WHERE ingestion_date = day) AS is_outage
    FROM countries c, calendar
    WHERE NOT EXISTS (SELECT 1 FROM silver_videos s WHERE s.country_code = c.country_code AND ingestion_date = day)
)
SELECT country_code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
       count(*) FILTER (is_outage) AS outage_days
FROM missing
GROUP BY country_code, gap
