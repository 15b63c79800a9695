-- The videos that entered, exited and stayed between successive charts.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
charts AS (
    SELECT *, row_number() OVER w AS chart_no, lag(ingestion_date) OVER w AS previous_date,
           lead(ingestion_date) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT country_code, ingestion_date FROM used)
    WINDOW w AS (PARTITION BY country_code ORDER BY ingestion_date)
),
this_chart AS (
    SELECT country_code, ingestion_date, previous_date, video_id, rank AS new_rank
    FROM charts JOIN used USING (country_code, ingestion_date)
    WHERE previous_date IS NOT NULL
),
chart_before AS (
    SELECT c.country_code, c.ingestion_date, previous_date, video_id, rank AS old_rank
    FROM charts c JOIN used u ON u.country_code = c.country_code AND u.ingestion_date = previous_date
)
SELECT country_code, ingestion_date, previous_date, count(*) FILTER (old_rank IS NULL) AS entered,
       count(*) FILTER (new_rank IS NULL) AS exited, count(new_rank - old_rank) AS stayed,
       entered / (entered + stayed) AS turnover, avg(abs(new_rank - old_rank)) AS mean_rank_shift
FROM this_chart FULL JOIN chart_before USING (country_code, ingestion_date, previous_date, video_id)
GROUP BY country_code, ingestion_date, previous_date
