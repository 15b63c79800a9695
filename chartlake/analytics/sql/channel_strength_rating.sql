-- Bradley-Terry strengths after ten iterations over all matches.
WITH RECURSIVE placings AS (
    SELECT country_code, ingestion_date, channel_id, min(rank) AS rank
    FROM silver_videos
    WHERE channel_id IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
),
games AS (
    SELECT x.channel_id, y.channel_id AS opponent, count(*) AS played, sum((sign(y.rank - x.rank) + 1) / 2) AS won
    FROM placings x JOIN placings y USING (country_code, ingestion_date)
    WHERE x.channel_id <> y.channel_id
    GROUP BY ALL
),
records AS (
    SELECT channel_id, CAST(coalesce(sum(played), 0) AS BIGINT) AS matches, coalesce(sum(won), 0) AS wins
    FROM (SELECT DISTINCT channel_id FROM placings) LEFT JOIN games USING (channel_id)
    GROUP BY ALL
),
iterations AS (
    SELECT 0 AS step, channel_id, CAST(1 AS DOUBLE) AS strength FROM records
    UNION ALL
    SELECT own.step + 1, own.channel_id,
           (r.wins + 1) / (2 / (own.strength + 1) + coalesce(sum(played / (own.strength + other.strength)), 0))
    FROM iterations own
    JOIN records r ON r.channel_id = own.channel_id
    LEFT JOIN games g ON g.channel_id = own.channel_id
    LEFT JOIN iterations other ON other.channel_id = g.opponent
    WHERE own.step < 10
    GROUP BY own.step, own.channel_id, own.strength, r.wins
)
SELECT channel_id, matches, wins, strength FROM iterations JOIN records USING (channel_id) WHERE step = 10
