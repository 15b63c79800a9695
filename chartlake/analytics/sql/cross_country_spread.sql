-- The countries that a video newly reaches, day by day.
WITH arrivals AS (
    SELECT video_id, country_code, min(ingestion_date) AS day, first(rank ORDER BY ingestion_date) AS rank
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
)
SELECT video_id, day AS arrival_date, CAST(day - min(day) OVER w AS INTEGER) AS days_since_first,
       count(*) AS new_countries, CAST(sum(count(*)) OVER w AS BIGINT) AS countries_reached,
       first(country_code ORDER BY rank, country_code) AS best_entry_country, min(rank) AS best_entry_rank
FROM arrivals
WHERE video_id IN (SELECT video_id FROM arrivals GROUP BY ALL HAVING count(*) > 1)
GROUP BY video_id, day
WINDOW w AS (PARTITION BY video_id ORDER BY day)
