-- Run status from the job's own WARN and ERROR log rows.
WITH c AS (
  SELECT run_id, count(*) FILTER (WHERE log_level = 'WARN') AS w,
         count(*) FILTER (WHERE log_level = 'ERROR') AS e
  FROM export_log WHERE source = 'T-SQL' AND run_id IS NOT NULL GROUP BY run_id)
SELECT r.run_id,
       CASE WHEN r.export_mode = 'Off' THEN 'Skipped'
            WHEN r.finished_at IS NULL THEN 'Running'
            WHEN coalesce(c.e, 0) > 0 THEN 'Failed'
            WHEN coalesce(c.w, 0) > 0 THEN 'Warning' ELSE 'Succeeded' END AS status,
       CASE WHEN r.export_mode = 'Off' THEN 0 WHEN r.finished_at IS NULL THEN NULL
            ELSE coalesce(c.w, 0) END AS warning_count,
       CASE WHEN r.export_mode = 'Off' THEN 0 WHEN r.finished_at IS NULL THEN NULL
            ELSE coalesce(c.e, 0) END AS error_count
FROM export_runs r LEFT JOIN c ON c.run_id = r.run_id
