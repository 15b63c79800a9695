-- The latest, then fullest, document of each folder.
WITH stamped AS (
    SELECT country, date,
           CASE WHEN regexp_matches(run, '^\d{4}-\d\d-\d\d') THEN TRY_CAST(run AS TIMESTAMPTZ) END AS ingestion_timestamp,
           coalesce(len(videos), 0) AS entries
    FROM (SELECT *, metadata.ingestion_timestamp AS run FROM bronze_charts)
)
SELECT *, count(*) OVER (PARTITION BY country, date) - 1 AS documents_dropped
FROM stamped
QUALIFY row_number() OVER (PARTITION BY country, date ORDER BY ingestion_timestamp DESC NULLS LAST, entries DESC) = 1
