-- PageRank on who picks up whose videos, by 160 steps of power iteration.
WITH RECURSIVE arrivals AS (
    SELECT video_id, country_code, min(ingestion_date) AS day, first(rank ORDER BY ingestion_date) AS rank
    FROM silver_videos
    WHERE video_id IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
),
edges AS (
    SELECT y.country_code AS source, x.country_code AS target, count(*) AS weight
    FROM arrivals x JOIN arrivals y USING (video_id)
    WHERE y.day - x.day BETWEEN 1 AND 3
    GROUP BY ALL
),
nodes AS (
    SELECT country_code, count(*) OVER () AS n,
           (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges WHERE target = country_code) AS led,
           (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges WHERE source = country_code) AS followed
    FROM (SELECT DISTINCT country_code FROM arrivals)
),
flows AS (
    SELECT s.country_code AS source, t.country_code AS target, s.n,
           CASE WHEN s.followed = 0 THEN 1 / s.n ELSE coalesce(weight, 0) / s.followed END AS share
    FROM nodes s CROSS JOIN nodes t
    LEFT JOIN edges e ON e.source = s.country_code AND e.target = t.country_code
),
iterations AS (
    SELECT 0 AS step, country_code, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15 / n + 0.85 * sum(share * score)
    FROM iterations JOIN flows ON source = country_code
    WHERE step < 160
    GROUP BY step, target, n
)
SELECT country_code, led, followed, score AS influence FROM iterations JOIN nodes USING (country_code) WHERE step = 160
