-- The stored channel versions, carried forward by Silver's names.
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
later AS (
    SELECT d.*, n.channel_key IS NOT NULL AS had_current,
           coalesce(
               lag(coalesce(d.channel_name, '')) OVER (PARTITION BY d.channel_id ORDER BY day),
               CASE WHEN n.channel_key IS NOT NULL THEN coalesce(n.channel_name, '') END
           ) AS name_before
    FROM daily d LEFT JOIN newest n ON n.channel_id = d.channel_id
    WHERE n.channel_key IS NULL OR day > n.valid_from
),
opened AS (
    SELECT (SELECT coalesce(max(channel_key), 0) FROM dim_channel)
               + row_number() OVER (ORDER BY had_current DESC, channel_id, day) AS channel_key,
           channel_id, channel_name,
           CASE WHEN name_before IS NULL THEN (SELECT min(ingestion_date) FROM silver_videos) ELSE day END AS valid_from,
           lead(day) OVER w - 1 AS valid_to, lead(day) OVER w IS NULL AS is_current
    FROM later
    WHERE name_before IS DISTINCT FROM coalesce(channel_name, '')
    WINDOW w AS (PARTITION BY channel_id ORDER BY day)
),
versions AS (
    SELECT channel_key, channel_id, channel_name, valid_from,
           CASE WHEN is_current AND changed_on IS NOT NULL THEN changed_on - 1 ELSE valid_to END AS valid_to,
           is_current AND changed_on IS NULL AS is_current
    FROM dim_channel
    LEFT JOIN (SELECT channel_id, min(valid_from) AS changed_on FROM opened GROUP BY ALL) USING (channel_id)
    UNION ALL
    SELECT * FROM opened
)
SELECT * FROM versions
