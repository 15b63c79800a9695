-- Hours from publication to the first chart, by country and category.
WITH first_facts AS (
    SELECT country_code, category_id, (epoch_us(ingestion_timestamp) - epoch_us(published_at)) / 3.6e9 AS wait
    FROM fact_video_trending
    JOIN dim_video USING (video_key) JOIN dim_category USING (category_key) JOIN dim_country USING (country_key)
    WHERE published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_key, country_key ORDER BY ingestion_timestamp, date_key) = 1
)
SELECT country_code, category_id, count(*) AS debuts, count(*) FILTER (wait < 0) AS before_publication,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM first_facts
GROUP BY ALL
