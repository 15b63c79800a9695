-- How a country's monthly chart slots are spread over channels.
WITH held AS (
    SELECT country_code, CAST(date_trunc('month', ingestion_date) AS DATE) AS month_start, channel_id, count(*) AS slots
    FROM fact_video_trending JOIN dim_channel USING (channel_key) JOIN dim_country USING (country_key)
    GROUP BY ALL
),
ordered AS (
    SELECT *, sum(slots) OVER (PARTITION BY country_code, month_start) AS total,
           sum(slots) OVER w AS running, row_number() OVER w AS place
    FROM held
    WINDOW w AS (PARTITION BY country_code, month_start ORDER BY slots DESC, channel_id)
)
SELECT country_code, month_start, CAST(total AS BIGINT) AS chart_slots, count(*) AS channels,
       sum(pow(slots / total, 2)) AS concentration, max(slots / total) AS top_share,
       min(place) FILTER (2 * running >= total) AS channels_for_half
FROM ordered
GROUP BY ALL
