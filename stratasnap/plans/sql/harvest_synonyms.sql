-- User synonyms and the stored text of their targets.
SELECT DISTINCT database_name, object_id, schema_name, object_name AS synonym_name,
       synonym_target AS base_object_name
FROM catalog_objects
WHERE object_type = 'SN' AND NOT is_ms_shipped
