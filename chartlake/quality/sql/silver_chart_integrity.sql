-- What keeps each chart from being one clean ranking.
WITH dated AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, ingestion_date, rank) AS holders
    FROM silver_videos
    WHERE ingestion_date IS NOT NULL
),
charts AS (
    SELECT country_code, ingestion_date, count(*) AS entries, count(*) - count(video_id) AS null_videos,
           greatest(max(rank), 0) - count(DISTINCT rank) FILTER (rank > 0) AS missing_ranks,
           count(DISTINCT rank) FILTER (holders > 1) AS shared_ranks,
           count(*) FILTER (rank NOT BETWEEN 1 AND 50) AS bad_ranks, count(DISTINCT ingestion_timestamp) AS runs
    FROM dated
    GROUP BY ALL
)
SELECT *, runs = 1 AND null_videos + missing_ranks + shared_ranks + bad_ranks = 0 AS is_clean FROM charts
