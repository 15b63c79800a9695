-- The Kaplan-Meier curve of first stays per category.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
charts AS (
    SELECT *, row_number() OVER w AS chart_no, lag(ingestion_date) OVER w AS previous_date,
           lead(ingestion_date) OVER w IS NULL AS is_last
    FROM (SELECT DISTINCT country_code, ingestion_date FROM used)
    WINDOW w AS (PARTITION BY country_code ORDER BY ingestion_date)
),
placed AS (
    SELECT *, chart_no - row_number() OVER (PARTITION BY country_code, video_id ORDER BY ingestion_date) AS stay
    FROM used JOIN charts USING (country_code, ingestion_date)
),
stays AS (
    SELECT first(category_id ORDER BY ingestion_date) AS category_id, count(*) AS length, bool_or(is_last) AS is_censored
    FROM (SELECT * FROM placed QUALIFY stay = min(stay) OVER (PARTITION BY country_code, video_id))
    GROUP BY country_code, video_id
    HAVING min(chart_no) > 1
),
risks AS (
    SELECT l.category_id, l.length, count(*) AS at_risk,
           count(*) FILTER (s.length = l.length AND NOT is_censored) AS ended,
           count(*) FILTER (s.length = l.length AND is_censored) AS censored
    FROM (SELECT DISTINCT category_id, length FROM stays) l
    JOIN stays s ON s.category_id = l.category_id AND s.length >= l.length
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category_id ORDER BY length) AS survival FROM risks
