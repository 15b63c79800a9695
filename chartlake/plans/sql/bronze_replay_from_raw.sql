-- Stored category names beside those of the newest category list.
WITH listed AS (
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
newest AS (
    SELECT * FROM names WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM category_responses)
),
entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
)
SELECT country, v.raw_api_response.snippet.categoryId AS category_id, v.category_name AS old_name,
       coalesce(n.category_name, 'Unknown') AS new_name, count(*) AS entries,
       v.category_name IS DISTINCT FROM coalesce(n.category_name, 'Unknown') AS is_changed
FROM entries LEFT JOIN newest n ON n.category_id = v.raw_api_response.snippet.categoryId
GROUP BY ALL
