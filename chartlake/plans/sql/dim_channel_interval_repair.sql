-- Every stored version with its repaired interval and what happened to it.
WITH started AS (
    SELECT *, greatest(valid_from, (
        SELECT max(valid_to) + 1 FROM dim_channel o WHERE o.channel_id = d.channel_id AND o.channel_key < d.channel_key
    )) AS start
    FROM dim_channel d
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM started o WHERE o.channel_id = s.channel_id AND o.channel_key > s.channel_key AND o.start <= s.start
    ) AS dropped
    FROM started s
),
chained AS (
    SELECT *, lead(start) OVER (PARTITION BY channel_id, dropped ORDER BY start) AS next_start FROM judged
)
SELECT channel_key, channel_id, channel_name,
       CASE WHEN NOT dropped THEN start END AS valid_from,
       CASE WHEN NOT dropped THEN next_start - 1 END AS valid_to,
       NOT dropped AND next_start IS NULL AS is_current,
       CASE WHEN dropped THEN 'dropped'
            WHEN start <> chained.valid_from OR next_start - 1 IS DISTINCT FROM chained.valid_to
                 OR (next_start IS NULL) <> chained.is_current THEN 'changed'
            ELSE 'kept' END AS action
FROM chained
