-- Each duration text, read leniently and fully.
WITH texts AS (
    SELECT v.duration, count(*) AS entries FROM (SELECT unnest(videos) AS v FROM bronze_charts) GROUP BY ALL
),
readings AS (
    SELECT duration, entries,
           TRY_CAST(
               coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 1) AS HUGEINT), 0) * 3600
               + coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 2) AS HUGEINT), 0) * 60
               + coalesce(TRY_CAST(regexp_extract(duration, 'PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?', 3) AS HUGEINT), 0) * 1
           AS BIGINT) AS lenient_seconds,
           CASE WHEN regexp_full_match(duration, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+(\.\d+)?S)?)?')
                 AND duration[-1] NOT IN ('P', 'T') THEN TRY_CAST(
               coalesce(TRY_CAST(regexp_extract(duration, '(\d+)W', 1) AS HUGEINT), 0) * 604800
               + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)D', 1) AS HUGEINT), 0) * 86400
               + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)H', 1) AS HUGEINT), 0) * 3600
               + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)M', 1) AS HUGEINT), 0) * 60
               + coalesce(TRY_CAST(regexp_extract(duration, '(\d+)(\.\d+)?S', 1) AS HUGEINT), 0) * 1
           AS BIGINT) END AS full_seconds
    FROM texts
)
SELECT *, coalesce(lenient_seconds = full_seconds, false) AS agrees FROM readings
