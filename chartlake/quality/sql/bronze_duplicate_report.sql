-- The videos observed more than once in a chart, and why.
WITH entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
),
counted AS (
    SELECT v.video_id, country, date, count(*) AS observations, count(DISTINCT v.ingestion_timestamp) AS runs,
           min(v.rank) AS best_rank, max(v.rank) AS worst_rank
    FROM entries
    GROUP BY ALL
)
SELECT *, CASE WHEN runs > 1 THEN 're_run' WHEN best_rank <> worst_rank THEN 'repeated_in_chart' ELSE 'copy' END AS cause
FROM counted
WHERE observations > 1
