-- Each run's categories, compared with the id's previous entry.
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
)
SELECT *, CASE WHEN lag(category_name) OVER w IS NULL THEN 'new'
               WHEN lag(category_name) OVER w <> category_name THEN 'renamed'
               ELSE 'same' END AS status
FROM names
WINDOW w AS (PARTITION BY category_id ORDER BY ingestion_timestamp)
