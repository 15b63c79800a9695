-- Totals for the seven days from every UTC midnight.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', ingestion_timestamp)) - to_days(back)) AS window_start,
       country_code, category_id, count(*) AS chart_slots, count(*) FILTER (rank <= 10) AS top_ten_slots,
       avg(rank) AS mean_rank, max(view_count) AS max_views
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM silver_videos)
GROUP BY ALL
