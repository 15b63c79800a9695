-- Every path and JSON type in the good responses.
WITH good AS (
    SELECT DISTINCT country_code, ingestion_timestamp, body
    FROM chart_responses
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
found AS (
    SELECT country_code, ingestion_timestamp, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day,
           replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN node.type = 'VARCHAR' THEN 'string'
                ELSE lower(node.type) END AS json_type
    FROM good, json_tree(body) AS node
    WHERE node.fullkey <> '$'
)
SELECT path, json_type, count(*) AS value_count,
       count(DISTINCT (country_code, ingestion_timestamp)) AS response_count,
       min(day) AS first_date, max(day) AS last_date
FROM found
GROUP BY ALL
