-- User sequences; bounds kept as stored text.
SELECT DISTINCT database_name, object_id, schema_name, object_name AS sequence_name,
       sequence.type_name AS type_name, sequence.precision AS precision, sequence.scale AS scale,
       sequence.start_value AS start_value, sequence.increment AS increment_value,
       sequence.minimum_value AS minimum_value, sequence.maximum_value AS maximum_value,
       sequence.is_cycling AS is_cycling, sequence.is_cached AS is_cached,
       sequence.cache_size AS cache_size
FROM catalog_objects
WHERE object_type = 'SO' AND NOT is_ms_shipped
