-- Snapshot files with type, scope and content length in characters.
SELECT relative_path, object_type, scope, length(content) AS content_chars FROM snapshot_files
