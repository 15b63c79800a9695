-- Per folder, the documents that contradict their metadata or their folder.
WITH folders AS (
    SELECT country, date, count(*) AS documents, CAST(coalesce(sum(len(videos)), 0) AS BIGINT) AS entries,
           count(*) FILTER (metadata IS NULL) AS no_metadata,
           count(*) FILTER (coalesce(len(videos), 0) = 0) AS no_videos,
           count(metadata) FILTER (metadata.video_count IS DISTINCT FROM coalesce(len(videos), 0)) AS count_mismatches,
           count(metadata) FILTER (metadata.country_code IS DISTINCT FROM country
                                OR metadata.ingestion_date IS DISTINCT FROM strftime(date, '%Y-%m-%d')) AS folder_mismatches
    FROM bronze_charts
    GROUP BY ALL
)
SELECT *, no_metadata + count_mismatches + folder_mismatches = 0 AS is_sound FROM folders
