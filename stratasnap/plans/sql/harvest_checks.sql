-- Check constraints of selected tables and table types.
SELECT c.database_name, c.constraint_id, c.parent_object_id, c.constraint_name, c.is_system_named,
       c.check_definition AS definition, c.is_disabled
FROM catalog_constraints c
WHERE c.constraint_type = 'C'
  AND EXISTS (SELECT 1 FROM catalog_objects o
              WHERE o.database_name = c.database_name AND o.object_id = c.parent_object_id
                AND NOT o.is_ms_shipped AND o.object_type IN ('U', 'TT')
                AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                                WHERE x.p.minor_id = 0
                                  AND lower(x.p.name) = 'microsoft_database_tools_support'))
