-- Columns of selected tables, views, table functions and table types, once each.
SELECT DISTINCT c.database_name, c.object_id, c.column_id, c.column_name, c.type_name,
       c.type_schema_name, c.is_user_defined_type, c.system_type_name, c.max_length, c.precision,
       c.scale, c.is_nullable, c.is_identity, c.seed_value, c.increment_value, c.is_computed,
       c.computed_definition, CASE WHEN c.is_computed THEN c.is_persisted END AS is_persisted,
       c.is_sparse, c.is_rowguidcol, c.generated_always_type, c.is_hidden, c.default_name,
       c.default_definition, c.default_is_system_named
FROM catalog_columns c
WHERE EXISTS (SELECT 1 FROM catalog_objects o
              WHERE o.database_name = c.database_name AND o.object_id = c.object_id
                AND NOT o.is_ms_shipped AND o.object_type IN ('U', 'V', 'IF', 'TF', 'TT')
                AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                                WHERE x.p.minor_id = 0
                                  AND lower(x.p.name) = 'microsoft_database_tools_support'))
