-- Chart results by the UTC weekday and hour of publication.
WITH careers AS (
    SELECT video_key, timezone('UTC', published_at) AS published, count(*) AS slots, min(rank) AS best
    FROM fact_video_trending JOIN dim_video USING (video_key)
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(isodow(published) AS INTEGER) AS weekday, CAST(hour(published) AS INTEGER) AS hour, count(*) AS videos,
       CAST(sum(slots) AS BIGINT) AS chart_slots, count(*) FILTER (best <= 10) / count(*) AS top_ten_share,
       avg(best) AS mean_best_rank
FROM careers
GROUP BY ALL
