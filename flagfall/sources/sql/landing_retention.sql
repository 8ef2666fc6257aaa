WITH versions AS (
    SELECT *, lead(last_modified) OVER in_order AS next_modified, row_number() OVER in_order AS position
    FROM landing_inventory WINDOW in_order AS (PARTITION BY object_key ORDER BY last_modified, version_id)
), needed AS (
    SELECT arg_max(version_id, position) AS version_id
    FROM versions JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM inventory_loads GROUP BY ALL)
         ON source_file = object_key
    WHERE NOT is_delete_marker AND last_modified <= loaded_at
    GROUP BY object_key
), aged AS (
    SELECT *, CASE WHEN version_id IN (SELECT version_id FROM needed) THEN NULL
                   WHEN starts_with(object_key, '_tmp/') AND last_modified <= TIMESTAMP '2026-09-30' THEN 'temporary'
                   WHEN next_modified <= TIMESTAMP '2026-09-01' THEN 'superseded' END AS by_age
    FROM versions
)
SELECT version_id, object_key, last_modified, size_bytes, coalesce(by_age, 'orphan_marker') AS reason,
       CASE by_age WHEN 'temporary' THEN last_modified + INTERVAL 1 DAY
                   WHEN 'superseded' THEN next_modified + INTERVAL 30 DAY END AS expired_at
FROM aged
QUALIFY by_age IS NOT NULL
     OR is_delete_marker AND next_modified IS NULL
        AND count(*) FILTER (by_age IS NULL) OVER (PARTITION BY object_key) = 1
