-- The facts after loading what landed before, on and after the last chart day.
WITH landed AS (
    SELECT *, CAST(ingestion_timestamp AS DATE) AS ingestion_date,
           (2 + sign(CAST(landed_at AS DATE) - max(CAST(ingestion_timestamp AS DATE)) OVER ()))::INT AS load_no
    FROM chart_responses
),
stored AS (
    SELECT DISTINCT country_code, ingestion_date, ingestion_timestamp, load_no, body
    FROM landed JOIN countries USING (country_code)
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY country_code, ingestion_date ORDER BY load_no)
),
charts AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS items
    FROM stored
    WHERE len(items) > 0
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY country_code, ingestion_date)
),
entries AS (
    SELECT ingestion_date, country_code, item ->> '$.id' AS video_id,
           item ->> '$.snippet.channelId' AS channel_id, item ->> '$.snippet.categoryId' AS category_id, rank,
           CASE WHEN regexp_full_match(item ->> '$.statistics.viewCount', ' *[+-]?[0-9]+ *')
                THEN try_cast(item ->> '$.statistics.viewCount' AS BIGINT) END AS view_count,
           ingestion_timestamp, load_no
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS rank FROM charts)
    QUALIFY rank = min(rank) OVER (PARTITION BY country_code, ingestion_date, video_id)
)
SELECT * FROM entries WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL
