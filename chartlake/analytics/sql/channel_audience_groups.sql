-- The connected groups of channels that share many charts.
WITH RECURSIVE members AS (
    SELECT DISTINCT channel_id AS node, country_code, ingestion_date
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
),
sizes AS (
    SELECT node, count(*) AS size FROM members GROUP BY ALL
),
pairs AS (
    SELECT x.node AS a, y.node AS b, count(*) AS shared
    FROM members x JOIN members y USING (country_code, ingestion_date)
    WHERE x.node <> y.node
    GROUP BY ALL
),
linked AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE shared >= 3 AND 5 * shared >= 2 * (x.size + y.size - shared)
),
reached AS (
    SELECT node, node AS other FROM sizes
    UNION
    SELECT node, b FROM reached JOIN linked ON a = other
)
SELECT node AS channel_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE a = node) AS links
FROM reached
GROUP BY node
