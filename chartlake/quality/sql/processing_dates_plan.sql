-- What a load does to each date of the fact.
SELECT ingestion_date, coalesce(s.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows,
       CASE WHEN f.n IS NULL THEN 'load' WHEN s.n IS NULL THEN 'keep' ELSE 'replace' END AS action,
       s.run > f.run AS silver_is_newer
FROM (SELECT ingestion_date, count(*) AS n, max(ingestion_timestamp) AS run FROM silver_videos GROUP BY ALL) s
FULL JOIN (SELECT ingestion_date, count(*) AS n, max(ingestion_timestamp) AS run FROM fact_video_trending GROUP BY ALL) f
    USING (ingestion_date)
WHERE ingestion_date IS NOT NULL
