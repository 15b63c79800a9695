-- The top 50 per day by points from all countries.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
scored AS (
    SELECT ingestion_date, video_id, CAST(sum(51 - rank) AS BIGINT) AS points, count(*) AS countries, min(rank) AS best_rank
    FROM used
    WHERE rank BETWEEN 1 AND 50
    GROUP BY ALL
)
SELECT ingestion_date,
       CAST(row_number() OVER (PARTITION BY ingestion_date ORDER BY points DESC, countries DESC, video_id) AS INTEGER) AS position,
       video_id, points, countries, best_rank
FROM scored
QUALIFY position <= 50
