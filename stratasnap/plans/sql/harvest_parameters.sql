-- Typed parameters of selected procedures and functions, without return values.
WITH kept AS (
  SELECT DISTINCT ON (database_name, object_id) database_name, object_id, parameters
  FROM catalog_objects o
  WHERE NOT is_ms_shipped AND object_type IN ('P', 'FN', 'IF', 'TF')
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                    WHERE x.p.minor_id = 0 AND lower(x.p.name) = 'microsoft_database_tools_support')),
params AS (SELECT database_name, object_id, unnest(parameters) AS p FROM kept)
SELECT database_name, object_id, p.parameter_id AS parameter_id, p.name AS parameter_name,
       p.type_name AS type_name, p.type_schema_name AS type_schema_name,
       p.is_user_defined_type AS is_user_defined_type, p.max_length AS max_length,
       p.precision AS precision, p.scale AS scale, p.is_output AS is_output
FROM params WHERE p.parameter_id > 0
