-- The facts that the responses give in an empty lake, with their attributes.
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
),
fetched AS (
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
),
kept AS (
    SELECT * FROM fetched QUALIFY rank = min(rank) OVER (PARTITION BY country_code, ingestion_date, video_id)
),
daily AS (
    SELECT channel_id, ingestion_date AS day, channel_name
    FROM kept
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id, ingestion_date ORDER BY ingestion_timestamp DESC, channel_name DESC NULLS LAST
    ) = 1
),
titles AS (
    SELECT video_id, first(title ORDER BY ingestion_date, country_code) AS title FROM kept GROUP BY ALL
),
categories AS (
    SELECT category_id, first(category_name ORDER BY ingestion_timestamp) AS category_name FROM kept GROUP BY ALL
)
SELECT k.ingestion_date, k.country_code, k.video_id, country_name, titles.title, k.channel_id,
       coalesce(daily.channel_name, '') AS channel_name, k.category_id, categories.category_name,
       CAST(rank AS INTEGER) AS rank,
       CASE WHEN regexp_full_match(view_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(view_count AS BIGINT) END AS view_count,
       CASE WHEN regexp_full_match(like_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(like_count AS BIGINT) END AS like_count,
       CASE WHEN regexp_full_match(comment_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(comment_count AS BIGINT) END AS comment_count,
       ingestion_timestamp
FROM kept k
JOIN titles USING (video_id)
JOIN categories USING (category_id)
JOIN daily ON daily.channel_id = k.channel_id AND daily.day = k.ingestion_date
