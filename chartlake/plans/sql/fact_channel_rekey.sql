-- Each fact's stored channel key and the key that is valid on its date.
WITH matched AS (
    SELECT date_key, video_key, country_key, f.channel_key AS old_channel_key, own.channel_id, max(v.channel_key) AS valid_key
    FROM fact_video_trending f
    LEFT JOIN dim_channel own ON own.channel_key = f.channel_key
    LEFT JOIN dim_channel v ON v.channel_id = own.channel_id
                           AND ingestion_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT date_key, video_key, country_key, old_channel_key, coalesce(valid_key, old_channel_key) AS channel_key,
       CASE WHEN channel_id IS NULL THEN 'dangling'
            WHEN valid_key IS NULL THEN 'uncovered'
            WHEN valid_key <> old_channel_key THEN 'moved'
            ELSE 'kept' END AS outcome
FROM matched
