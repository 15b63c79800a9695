-- The stored channel versions that cover each Silver row's date.
SELECT video_id, country_code, ingestion_date, s.channel_id, count(d.channel_key) AS matching_versions,
       max(d.channel_key) AS channel_key, first(d.channel_name ORDER BY d.channel_key DESC) AS stored_name,
       CASE WHEN matching_versions > 0 THEN coalesce(stored_name, '') <> coalesce(s.channel_name, '') END AS name_differs
FROM silver_videos s
LEFT JOIN dim_channel d ON d.channel_id = s.channel_id
                       AND ingestion_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
GROUP BY video_id, country_code, ingestion_date, s.channel_id, s.channel_name
