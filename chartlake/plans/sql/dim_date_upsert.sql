-- The stored calendar, plus Silver's unseen dates.
SELECT * FROM dim_date
UNION ALL
SELECT d, CAST(strftime(d, '%Y%m%d') AS BIGINT), CAST(day(d) AS INTEGER), dayname(d),
       CAST(weekofyear(d) AS INTEGER), CAST(month(d) AS INTEGER), monthname(d),
       CAST(quarter(d) AS INTEGER), CAST(year(d) AS INTEGER)
FROM (SELECT ingestion_date AS d FROM silver_videos EXCEPT SELECT full_date FROM dim_date)
WHERE d IS NOT NULL
