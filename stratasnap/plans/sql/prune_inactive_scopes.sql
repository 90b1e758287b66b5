-- Snapshot rows of active databases and of the server scope.
SELECT relative_path, scope, object_type, run_id
FROM snapshot_files
WHERE scope = '(Server)'
   OR lower(scope) IN (SELECT lower(database_name) FROM export_databases WHERE is_active)
