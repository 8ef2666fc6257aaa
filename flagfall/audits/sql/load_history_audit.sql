WITH landed AS (
    SELECT object_key AS path, count(*) AS n, max(last_modified) AS modified
    FROM landing_objects WHERE starts_with(object_key, 'raw/') GROUP BY ALL
), recorded AS (
    SELECT source_file AS path, count(*) AS n, max(loaded_at) AS last_loaded_at FROM load_history GROUP BY ALL
), stored AS (
    SELECT _source_file AS path, count(*) AS n FROM raw_trips GROUP BY ALL
)
SELECT path, coalesce(landed.n, 0) AS versions, coalesce(recorded.n, 0) AS history_entries,
       coalesce(stored.n, 0) AS raw_rows, last_loaded_at,
       CASE WHEN history_entries = 0 AND raw_rows = 0 THEN 'not_loaded'
            WHEN history_entries = 0 THEN 'unrecorded'
            WHEN versions = 0 THEN 'not_landed'
            WHEN raw_rows = 0 THEN 'empty'
            WHEN history_entries > 1 THEN 'loaded_twice'
            WHEN modified > last_loaded_at THEN 'changed'
            ELSE 'ok' END AS status
FROM landed FULL JOIN recorded USING (path) FULL JOIN stored USING (path)
