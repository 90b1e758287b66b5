-- Cleaned, numbered items of the order, exclude and mask lists.
WITH lists AS (
  SELECT database_name, schema_name, table_name, 'order' AS role, order_by_columns AS list FROM export_table_specs
  UNION ALL SELECT database_name, schema_name, table_name, 'exclude', exclude_columns FROM export_table_specs
  UNION ALL SELECT database_name, schema_name, table_name, 'mask', mask_columns FROM export_table_specs),
pieces AS (
  SELECT database_name, schema_name, table_name, role,
         generate_subscripts(string_split(list, ','), 1) AS ordinal,
         unnest(string_split(list, ',')) AS piece
  FROM lists WHERE list IS NOT NULL)
SELECT database_name, schema_name, table_name, role, CAST(ordinal AS INTEGER) AS ordinal,
       trim(replace(replace(piece, '[', ''), ']', '')) AS column_name
FROM pieces
WHERE trim(piece) <> ''
