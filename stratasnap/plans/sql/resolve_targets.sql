-- Active databases with environment, sanitised base path and availability.
SELECT database_name,
       coalesce(nullif(environment, ''), 'PROD') AS environment,
       translate(coalesce(nullif(folder_name, ''), database_name), '\/:*?"<>|', '_________') || '/'
         || translate(coalesce(nullif(environment, ''), 'PROD'), '\/:*?"<>|', '_________') || '/' AS base_path,
       CASE WHEN state_desc = 'ONLINE' THEN 'online'
            WHEN state_desc IS NULL THEN 'missing' ELSE 'offline' END AS availability
FROM export_databases
WHERE is_active
