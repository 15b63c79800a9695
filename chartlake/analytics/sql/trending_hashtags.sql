-- Each country's twenty most charted hashtags per week.
WITH used AS (
    SELECT * FROM silver_videos WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
),
tagged AS (
    SELECT DISTINCT country_code, ingestion_date, video_id,
           lower(unnest(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM (SELECT *, unnest([title, description]) AS text FROM used)
),
counted AS (
    SELECT country_code, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start, hashtag,
           count(*) AS chart_slots, count(DISTINCT video_id) AS videos
    FROM tagged
    GROUP BY ALL
)
SELECT country_code, week_start,
       CAST(row_number() OVER (
           PARTITION BY country_code, week_start ORDER BY chart_slots DESC, videos DESC, hashtag
       ) AS INTEGER) AS position,
       hashtag, chart_slots, videos
FROM counted
QUALIFY position <= 20
