files AS (SELECT * FROM snapshot_files QUALIFY file_id = max(file_id) OVER (PARTITION BY object_key))
