-- Whether each channel is new, absent, changed or unchanged, and from when.
WITH daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, ingestion_date ORDER BY ingestion_timestamp DESC, channel_name DESC NULLS LAST
    ) = 1
),
newest AS (
    SELECT * FROM dim_channel WHERE is_current
    QUALIFY channel_key = max(channel_key) OVER (PARTITION BY channel_id)
),
changes AS (
    SELECT channel_id, min(day) AS effective_date, first(d.channel_name ORDER BY day) AS new_name
    FROM daily d LEFT JOIN newest n USING (channel_id)
    WHERE n.channel_key IS NULL
       OR (day > n.valid_from AND coalesce(d.channel_name, '') <> coalesce(n.channel_name, ''))
    GROUP BY ALL
)
SELECT channel_id,
       CASE WHEN n.channel_key IS NULL THEN 'new'
            WHEN channel_id NOT IN (SELECT channel_id FROM daily) THEN 'absent'
            WHEN effective_date IS NOT NULL THEN 'changed'
            ELSE 'unchanged' END AS status,
       n.channel_key AS current_key, n.channel_name AS current_name, new_name, effective_date
FROM (SELECT channel_id FROM daily UNION SELECT channel_id FROM newest)
LEFT JOIN newest n USING (channel_id)
LEFT JOIN changes USING (channel_id)
