-- Totals for every combination of month, country and category.
WITH facts AS (
    SELECT *, CAST(date_trunc('month', full_date) AS DATE) AS month_start
    FROM fact_video_trending
    JOIN dim_date USING (date_key) JOIN dim_country USING (country_key) JOIN dim_category USING (category_key)
)
SELECT CAST(grouping(month_start, country_code, category_id) AS INTEGER) AS level, month_start, country_code, category_id,
       count(*) AS chart_slots, count(*) FILTER (rank <= 10) AS top_ten_slots,
       count(DISTINCT video_key) AS videos, avg(rank) AS mean_rank
FROM facts
GROUP BY CUBE (month_start, country_code, category_id)
HAVING count(*) > 0
