-- Each country's ten leading channels.
WITH totals AS (
    SELECT country_code, channel_id, count(*) AS chart_slots, count(DISTINCT video_key) AS videos,
           count(DISTINCT ingestion_date) AS days, min(rank) AS best_rank
    FROM fact_video_trending JOIN dim_channel USING (channel_key) JOIN dim_country USING (country_key)
    GROUP BY ALL
),
names AS (
    SELECT channel_id, first(channel_name ORDER BY channel_key DESC) AS channel_name FROM dim_channel GROUP BY ALL
)
SELECT country_code,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY chart_slots DESC, videos DESC, channel_id) AS INTEGER) AS position,
       channel_id, channel_name, chart_slots, videos, days, best_rank
FROM totals JOIN names USING (channel_id)
QUALIFY position <= 10
