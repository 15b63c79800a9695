-- One version per period under a name; a channel's first starts with the table.
WITH daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, ingestion_date ORDER BY ingestion_timestamp DESC, channel_name DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY coalesce(channel_name, '')
        IS DISTINCT FROM lag(coalesce(channel_name, '')) OVER (PARTITION BY channel_id ORDER BY day)
)
SELECT row_number() OVER (ORDER BY channel_id, day) AS channel_key, channel_id, channel_name,
       CASE WHEN lag(day) OVER w IS NULL THEN (SELECT min(ingestion_date) FROM silver_videos) ELSE day END AS valid_from,
       lead(day) OVER w - 1 AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY channel_id ORDER BY day)
