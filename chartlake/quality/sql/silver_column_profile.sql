-- Per day and column, the nulls, distinct values, empties and greatest length.
WITH texts AS (
    SELECT ingestion_date, CAST(COLUMNS(* EXCLUDE (ingestion_date)) AS VARCHAR) FROM silver_videos
),
cells AS (
    SELECT *, column_name NOT IN (
        'published_at', 'duration_seconds', 'view_count', 'like_count', 'comment_count', 'rank', 'ingestion_timestamp'
    ) AS is_text
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
)
SELECT ingestion_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
       CASE WHEN is_text THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM cells
GROUP BY ingestion_date, column_name, is_text
