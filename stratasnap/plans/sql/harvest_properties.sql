-- Object and column properties of selected objects other than table types.
WITH kept AS (
  SELECT DISTINCT ON (database_name, object_id) database_name, object_id, properties
  FROM catalog_objects o
  WHERE NOT is_ms_shipped AND object_type IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                    WHERE x.p.minor_id = 0 AND lower(x.p.name) = 'microsoft_database_tools_support')),
props AS (SELECT database_name, object_id, unnest(properties) AS p FROM kept)
SELECT database_name, object_id AS major_id, p.minor_id AS minor_id, p.name AS property_name,
       substring(p.value, 1, 4000) AS property_value
FROM props
