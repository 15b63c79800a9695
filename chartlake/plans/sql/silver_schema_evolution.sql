-- Each chart's first item per video, with its tags and whether it is sponsored.
WITH latest AS (
    SELECT country_code, CAST(ingestion_timestamp AS DATE) AS ingestion_date, body
    FROM chart_responses JOIN countries USING (country_code)
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY country_code, ingestion_date ORDER BY ingestion_timestamp DESC) = 1
),
items AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS rank
    FROM (SELECT * EXCLUDE (body), json_extract(body, '$.items[*]') AS items FROM latest)
),
typed AS (
    SELECT *, item ->> '$.id' AS video_id,
           CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(item, '$.snippet.tags[*]'))
                THEN item ->> '$.snippet.tags[*]' END AS tag_list
    FROM items
)
SELECT video_id, country_code, ingestion_date, rank,
       CASE WHEN tag_list IS NOT NULL THEN coalesce(array_to_string(tag_list, ','), '') END AS tags,
       len(tag_list)::INT AS tag_count,
       CASE WHEN json_type(item, '$.contentDetails.sponsored') = 'BOOLEAN'
            THEN (item ->> '$.contentDetails.sponsored') = 'true' END AS sponsored
FROM typed
QUALIFY rank = min(rank) OVER (PARTITION BY country_code, ingestion_date, video_id)
