-- The surviving observation per video, country and date.
WITH entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
),
typed AS (
    SELECT v.video_id, country AS country_code, date AS ingestion_date, TRY_CAST(v.rank AS INTEGER) AS rank,
           CASE WHEN regexp_matches(v.ingestion_timestamp, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(v.ingestion_timestamp AS TIMESTAMPTZ) END AS ingestion_timestamp,
           v.channel_id,
           v.title,
           CASE WHEN regexp_full_match(v.view_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.view_count AS BIGINT) END AS view_count,
           CASE WHEN regexp_full_match(v.like_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.like_count AS BIGINT) END AS like_count,
           CASE WHEN regexp_full_match(v.comment_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.comment_count AS BIGINT) END AS comment_count
    FROM entries
)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY video_id, country_code, ingestion_date
    ORDER BY ingestion_timestamp DESC NULLS LAST, rank, channel_id, title, view_count, like_count, comment_count
) = 1
