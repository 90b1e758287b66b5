-- One operator-readable line per log event.
SELECT log_id,
       log_level || ': ' || coalesce(database_name || ': ', '') || substring(message, 1, 4000) AS line
FROM export_log
