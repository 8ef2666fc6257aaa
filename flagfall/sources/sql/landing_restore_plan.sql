WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified, version_id) AS position,
           if(is_delete_marker, NULL, version_id) AS content, if(is_delete_marker, NULL, size_bytes) AS bytes
    FROM landing_inventory
    LEFT JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM inventory_loads GROUP BY ALL)
         ON source_file = object_key
    WHERE starts_with(object_key, 'raw/')
), files AS (
    SELECT object_key,
           arg_max_null(content, position) FILTER (last_modified <= TIMESTAMP '2026-09-14') AS restore_version_id,
           arg_max_null(bytes, position) FILTER (last_modified <= TIMESTAMP '2026-09-14') AS restore_bytes,
           arg_max_null(content, position) AS current_version_id,
           arg_max_null(content, position) FILTER (last_modified <= loaded_at) AS loaded_version_id
    FROM versions GROUP BY object_key
)
SELECT object_key, if(restore_version_id IS NULL, 'withdraw', 'restore') AS action, * EXCLUDE (object_key),
       loaded_version_id IS NOT NULL AND loaded_version_id IS DISTINCT FROM restore_version_id AS load_affected
FROM files
WHERE current_version_id IS DISTINCT FROM restore_version_id
