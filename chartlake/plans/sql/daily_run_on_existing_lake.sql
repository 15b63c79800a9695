-- Every fact, with its ids, after the responses and the backlog have passed through the stored lake.
WITH latest AS (
    SELECT country_code, country_name, ingestion_timestamp, body,
           CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date
    FROM chart_responses JOIN countries USING (country_code)
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY country_code, ingestion_date ORDER BY ingestion_timestamp DESC) = 1
),
items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS rank
    FROM (SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS items FROM latest)
),
entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
    WHERE NOT EXISTS (SELECT 1 FROM latest WHERE country_code = country AND ingestion_date = date)
),
typed AS (
    SELECT v.video_id, country AS country_code, date AS ingestion_date, TRY_CAST(v.rank AS INTEGER) AS rank,
           CASE WHEN regexp_matches(v.ingestion_timestamp, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(v.ingestion_timestamp AS TIMESTAMPTZ) END AS ingestion_timestamp,
           v.channel_id,
           v.channel_name,
           v.category_id
    FROM entries
    UNION ALL
    SELECT item ->> '$.id', country_code, ingestion_date, CAST(rank AS INTEGER), ingestion_timestamp,
           item ->> '$.snippet.channelId', item ->> '$.snippet.channelTitle', item ->> '$.snippet.categoryId'
    FROM items
),
fresh AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY video_id, country_code, ingestion_date
        ORDER BY ingestion_timestamp DESC NULLS LAST, rank, channel_id, category_id, channel_name
    ) = 1
),
silver AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT video_id, country_code, ingestion_date, rank, ingestion_timestamp, channel_id, channel_name, category_id
    FROM silver_videos s
    WHERE NOT EXISTS (
        SELECT 1 FROM fresh f
        WHERE f.country_code = s.country_code AND f.ingestion_date IS NOT DISTINCT FROM s.ingestion_date
    )
),
daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM silver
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
           CASE WHEN name_before IS NULL THEN (SELECT min(ingestion_date) FROM silver) ELSE day END AS valid_from,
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
),
video_keys AS (
    SELECT video_key, video_id FROM dim_video
    UNION ALL
    SELECT (SELECT coalesce(max(video_key), 0) FROM dim_video) + row_number() OVER (ORDER BY video_id), video_id
    FROM (SELECT video_id FROM silver WHERE video_id IS NOT NULL EXCEPT SELECT video_id FROM dim_video)
),
category_keys AS (
    SELECT category_key, category_id FROM dim_category
    UNION ALL
    SELECT (SELECT coalesce(max(category_key), 0) FROM dim_category) + row_number() OVER (ORDER BY category_id), category_id
    FROM (SELECT category_id FROM silver WHERE category_id IS NOT NULL EXCEPT SELECT category_id FROM dim_category)
),
country_keys AS (
    SELECT country_key, country_code FROM dim_country
    UNION ALL
    SELECT (SELECT coalesce(max(country_key), 0) FROM dim_country) + row_number() OVER (ORDER BY country_code), country_code
    FROM (SELECT country_code FROM silver WHERE country_code IS NOT NULL EXCEPT SELECT country_code FROM dim_country)
)
SELECT ingestion_date, country_code, video_id, channel_id, category_id, rank, ingestion_timestamp
FROM fact_video_trending
LEFT JOIN country_keys USING (country_key)
LEFT JOIN video_keys USING (video_key)
LEFT JOIN versions USING (channel_key)
LEFT JOIN category_keys USING (category_key)
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM silver WHERE ingestion_date IS NOT NULL)
UNION ALL
SELECT ingestion_date, country_code, video_id, channel_id, category_id, rank, ingestion_timestamp
FROM silver s
WHERE ingestion_date IS NOT NULL AND video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL
  AND (channel_id NOT IN (SELECT channel_id FROM newest) OR EXISTS (
      SELECT 1 FROM dim_channel d
      WHERE d.channel_id = s.channel_id AND s.ingestion_date BETWEEN valid_from AND coalesce(valid_to, s.ingestion_date)
  ))
