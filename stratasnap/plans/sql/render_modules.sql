-- Session settings and trimmed definitions of views, routines and triggers.
SELECT DISTINCT database_name, object_id, object_type,
       CASE WHEN uses_ansi_nulls = false THEN 'SET ANSI_NULLS OFF' ELSE 'SET ANSI_NULLS ON' END AS ansi_stmt,
       CASE WHEN uses_quoted_identifier = false THEN 'SET QUOTED_IDENTIFIER OFF'
            ELSE 'SET QUOTED_IDENTIFIER ON' END AS qi_stmt,
       coalesce(trim(definition, ' ' || chr(9) || chr(13) || chr(10)),
                '-- Definition not readable (encrypted or no permission to view it).') AS definition_stmt
FROM catalog_objects o
WHERE NOT is_ms_shipped
  AND (object_type = 'DT'
       OR (object_type IN ('V', 'P', 'FN', 'IF', 'TF', 'TR')
           AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(o.properties) AS p) x
                           WHERE x.p.minor_id = 0
                             AND lower(x.p.name) = 'microsoft_database_tools_support')))
