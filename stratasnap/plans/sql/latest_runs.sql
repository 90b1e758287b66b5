-- Each server's latest run with its status and publishing action.
WITH c AS (
  SELECT run_id, count(*) FILTER (WHERE log_level = 'WARN') AS w,
         count(*) FILTER (WHERE log_level = 'ERROR') AS e
  FROM export_log WHERE source = 'T-SQL' AND run_id IS NOT NULL GROUP BY run_id),
s AS (
  SELECT r.run_id, r.server_label, r.started_at,
         CASE WHEN r.export_mode = 'Off' THEN 'Skipped'
              WHEN r.finished_at IS NULL THEN 'Running'
              WHEN coalesce(c.e, 0) > 0 THEN 'Failed'
              WHEN coalesce(c.w, 0) > 0 THEN 'Warning' ELSE 'Succeeded' END AS status,
         row_number() OVER (PARTITION BY r.server_label ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM export_runs r LEFT JOIN c ON c.run_id = r.run_id)
SELECT server_label, run_id, started_at, status,
       CASE WHEN status IN ('Succeeded', 'Warning') THEN 'proceed'
            WHEN status = 'Skipped' THEN 'skip' ELSE 'fail' END AS action
FROM s WHERE rn = 1
