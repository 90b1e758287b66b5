-- Active rows per allow-list.
SELECT 'export_databases' AS table_name, count(*) FILTER (WHERE is_active) AS n FROM export_databases
UNION ALL
SELECT 'export_table_specs', count(*) FILTER (WHERE is_active) FROM export_table_specs
