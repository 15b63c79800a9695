-- For each country, the five with the most similar sets of videos.
WITH arrivals AS (
    SELECT video_id, country_code, min(ingestion_date) AS day, first(rank ORDER BY ingestion_date) AS rank
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS size FROM arrivals
),
pairs AS (
    SELECT x.country_code, y.country_code AS other_country, count(*) AS shared_videos,
           count(*) / (x.size + y.size - count(*)) AS similarity, avg(y.day - x.day) AS mean_lead_days
    FROM sized x JOIN sized y USING (video_id)
    WHERE x.country_code <> y.country_code
    GROUP BY x.country_code, y.country_code, x.size, y.size
)
SELECT country_code,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY similarity DESC, other_country) AS INTEGER) AS position,
       other_country, shared_videos, similarity, mean_lead_days
FROM pairs
QUALIFY position <= 5
