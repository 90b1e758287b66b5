-- CREATE SYNONYM statements.
SELECT DISTINCT database_name, object_id,
       'CREATE SYNONYM [' || replace(schema_name, ']', ']]') || '].[' || replace(object_name, ']', ']]')
         || '] FOR ' || synonym_target AS stmt
FROM catalog_objects
WHERE object_type = 'SN' AND NOT is_ms_shipped
