-- Row counts against the default cap of 10,000 rows.
SELECT 'param_values' AS table_name, count(*) AS row_count, count(*) > 10000 AS skipped FROM param_values
UNION ALL SELECT 'customer', count(*), count(*) > 10000 FROM customer
UNION ALL SELECT 'orders', count(*), count(*) > 10000 FROM orders
UNION ALL SELECT 'lineitem', count(*), count(*) > 10000 FROM lineitem
UNION ALL SELECT 'events', count(*), count(*) > 10000 FROM events
