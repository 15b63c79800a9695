-- A line on the latest good response per country and date.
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
SELECT l.country_code, l.ingestion_date, l.ingestion_timestamp, count(rank) AS video_count,
       max(item ->> '$.id') FILTER (rank = 1) AS top_video_id,
       count(rank) - count(names.category_name) AS unknown_categories
FROM latest l
LEFT JOIN items USING (country_code, ingestion_date)
LEFT JOIN names ON names.ingestion_timestamp = l.ingestion_timestamp
               AND names.category_id = (item ->> '$.snippet.categoryId')
GROUP BY ALL
