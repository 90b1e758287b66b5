-- User objects whose structure is exported, minus tool objects.
SELECT DISTINCT database_name, object_id, object_type
FROM catalog_objects o
WHERE NOT is_ms_shipped
  AND object_type IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR', 'TT')
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                  WHERE x.p.minor_id = 0 AND lower(x.p.name) = 'microsoft_database_tools_support')
