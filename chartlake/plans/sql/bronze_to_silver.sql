-- One typed observation per video, country and date.
WITH entries AS (
    SELECT country, date, unnest(videos) AS v FROM bronze_charts
),
typed AS (
    SELECT v.video_id, v.channel_id, v.channel_name, v.title, v.description,
           CASE WHEN regexp_matches(v.published_at, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(v.published_at AS TIMESTAMPTZ) END AS published_at,
           v.category_id, v.category_name,
           coalesce(TRY_CAST(
               coalesce(TRY_CAST(regexp_extract(v.duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 1) AS HUGEINT), 0) * 3600
               + coalesce(TRY_CAST(regexp_extract(v.duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 2) AS HUGEINT), 0) * 60
               + coalesce(TRY_CAST(regexp_extract(v.duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 3) AS HUGEINT), 0) * 1
           AS BIGINT), 0) AS duration_seconds,
           v.definition, v.caption,
           CASE WHEN regexp_full_match(v.view_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.view_count AS BIGINT) END AS view_count,
           CASE WHEN regexp_full_match(v.like_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.like_count AS BIGINT) END AS like_count,
           CASE WHEN regexp_full_match(v.comment_count, ' *[+-]?[0-9]+ *') THEN TRY_CAST(v.comment_count AS BIGINT) END AS comment_count,
           country AS country_code, v.country_name, TRY_CAST(v.rank AS INTEGER) AS rank,
           CASE WHEN regexp_matches(v.ingestion_timestamp, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(v.ingestion_timestamp AS TIMESTAMPTZ) END AS ingestion_timestamp,
           date AS ingestion_date
    FROM entries
)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY video_id, country_code, ingestion_date
    ORDER BY ingestion_timestamp DESC NULLS LAST, rank, channel_id, channel_name, title, description,
             published_at, category_id, category_name, duration_seconds, definition, caption,
             view_count, like_count, comment_count, country_name
) = 1
