-- The raw values that cannot be typed.
WITH entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
),
cells AS (
    UNPIVOT (
        SELECT country, date, v.view_count, v.like_count, v.comment_count, v.published_at, v.ingestion_timestamp, v.duration
        FROM entries
    ) ON view_count, like_count, comment_count, published_at, ingestion_timestamp, duration
    INTO NAME field VALUE raw_value
)
SELECT field, raw_value, count(*) AS occurrences, count(DISTINCT country) AS countries,
       min(date) AS first_date, max(date) AS last_date
FROM cells
WHERE CASE
    WHEN field = 'duration' THEN raw_value = 'PT' OR NOT regexp_full_match(raw_value, 'PT(\d+H)?(\d+M)?(\d+S)?')
    WHEN field LIKE '%count' THEN
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') THEN TRY_CAST(raw_value AS BIGINT) END IS NULL
    ELSE CASE WHEN regexp_matches(raw_value, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(raw_value AS TIMESTAMPTZ) END IS NULL
END
GROUP BY ALL
