-- Each category's weekly share of a country's chart.
WITH weekly AS (
    SELECT country_code, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start, category_id, category_name,
           count(*) AS chart_slots
    FROM fact_video_trending JOIN dim_category USING (category_key) JOIN dim_country USING (country_key)
    GROUP BY ALL
),
shares AS (
    SELECT *, chart_slots / sum(chart_slots) OVER (PARTITION BY country_code, week_start) AS share FROM weekly
)
SELECT s.*, CASE WHEN EXISTS (
           SELECT 1 FROM shares o WHERE o.country_code = s.country_code AND o.week_start = s.week_start - 7
       ) THEN coalesce(p.share, 0) END AS previous_share
FROM shares s
LEFT JOIN shares p ON p.country_code = s.country_code AND p.category_id = s.category_id AND p.week_start = s.week_start - 7
