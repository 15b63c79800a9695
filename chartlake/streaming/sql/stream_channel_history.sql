-- One version per period under a name, with the days observed in it.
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
),
versions AS (
    SELECT channel_id, day AS valid_from, channel_name, lead(day) OVER w - 1 AS valid_to, lead(day) OVER w IS NULL AS is_current
    FROM starts
    WINDOW w AS (PARTITION BY channel_id ORDER BY day)
)
SELECT v.*, (
    SELECT count(*) FROM daily d
    WHERE d.channel_id = v.channel_id AND d.day BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
) AS observed_days
FROM versions v
