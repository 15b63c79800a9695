-- What each layer holds of each chart, and the job that the chart waits for.
WITH raw AS (
    SELECT country_code, CAST(ingestion_timestamp AS DATE) AS ingestion_date, ingestion_timestamp AS run,
           CASE WHEN json_valid(body) THEN CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT) END AS entries
    FROM chart_responses JOIN countries USING (country_code)
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    QUALIFY row_number() OVER (PARTITION BY country_code, ingestion_date ORDER BY run DESC) = 1
),
bronze AS (
    SELECT country AS country_code, date AS ingestion_date,
           CASE WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(stamp AS TIMESTAMPTZ) END AS run,
           coalesce(len(videos), 0) AS entries
    FROM (SELECT *, metadata.ingestion_timestamp AS stamp FROM bronze_charts)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, date ORDER BY run DESC NULLS LAST, entries DESC) = 1
),
silver AS (
    SELECT country_code, ingestion_date, max(ingestion_timestamp) AS run, count(*) AS entries
    FROM silver_videos
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND category_id IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
),
gold AS (
    SELECT country_code, ingestion_date, max(ingestion_timestamp) AS run, count(*) AS entries
    FROM fact_video_trending JOIN dim_country USING (country_key)
    GROUP BY ALL
)
SELECT country_code, ingestion_date, raw.entries AS raw_entries, bronze.entries AS bronze_entries,
       silver.entries AS silver_entries, gold.entries AS gold_entries,
       CASE WHEN raw.entries > 0 AND coalesce(raw.run > greatest(bronze.run, silver.run, gold.run), true) THEN 'ingest'
            WHEN bronze.entries > 0
                 AND (greatest(silver.run, gold.run) IS NULL OR bronze.run > greatest(silver.run, gold.run)) THEN 'silver'
            WHEN silver.entries > 0 AND coalesce(silver.run > gold.run, true) THEN 'gold' END AS next_job
FROM raw
FULL JOIN bronze USING (country_code, ingestion_date)
FULL JOIN silver USING (country_code, ingestion_date)
FULL JOIN gold USING (country_code, ingestion_date)
