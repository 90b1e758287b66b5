-- CREATE SCHEMA statements with owner.
SELECT database_name, schema_id, schema_name,
       'CREATE SCHEMA [' || replace(schema_name, ']', ']]') || ']'
         || coalesce(' AUTHORIZATION [' || replace(owner_name, ']', ']]') || ']', '') AS stmt
FROM (SELECT database_name, schema_id, max(schema_name) AS schema_name, max(schema_owner) AS owner_name
      FROM catalog_objects WHERE schema_id BETWEEN 5 AND 16383 GROUP BY database_name, schema_id)
