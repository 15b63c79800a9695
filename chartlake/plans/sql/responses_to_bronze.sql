-- The entries of the latest good response per country and date.
WITH latest AS (
    SELECT country_code, country_name, ingestion_timestamp, body,
           CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date
    FROM chart_responses JOIN countries USING (country_code)
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY country_code, ingestion_date ORDER BY ingestion_timestamp DESC) = 1
),
listed AS (
    SELECT ingestion_timestamp, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT ingestion_timestamp, json_extract(body, '$.items[*]') AS items FROM category_responses)
),
names AS (
    SELECT ingestion_timestamp, item ->> '$.id' AS category_id,
           arg_max(item ->> '$.snippet.title', place) AS category_name
    FROM listed
    WHERE (item ->> '$.id') IS NOT NULL AND (item ->> '$.snippet.title') <> ''
    GROUP BY ALL
),
items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS rank
    FROM (SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS items FROM latest)
)
SELECT country_code, ingestion_date, rank, items.ingestion_timestamp, country_name,
       item ->> '$.id' AS video_id,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.channelTitle' AS channel_name,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.publishedAt' AS published_at,
       item ->> '$.snippet.categoryId' AS category_id,
       coalesce(names.category_name, 'Unknown') AS category_name,
       item ->> '$.contentDetails.duration' AS duration,
       item ->> '$.contentDetails.definition' AS definition,
       item ->> '$.contentDetails.caption' AS caption,
       item ->> '$.statistics.viewCount' AS view_count,
       item ->> '$.statistics.likeCount' AS like_count,
       item ->> '$.statistics.commentCount' AS comment_count
FROM items
LEFT JOIN names ON names.ingestion_timestamp = items.ingestion_timestamp
               AND names.category_id = (item ->> '$.snippet.categoryId')
