-- param_text as N-quoted literals in the three text modes.
WITH base AS (
  SELECT entry_id, param_text,
         'N''' || replace(replace(replace(replace(param_text, '''', ''''''),
                  chr(13) || chr(10), ''' + NCHAR(13) + NCHAR(10) + N'''),
                  chr(13), ''' + NCHAR(13) + N'''),
                  chr(10), ''' + NCHAR(10) + N''') || '''' AS spliced,
         'N''' || replace(param_text, '''', '''''') || '''' AS raw_literal,
         regexp_matches(param_text, '(^|[\r\n])[ \t]*[Gg][Oo]([ \t\r\n]|$)') AS has_go
  FROM param_values)
SELECT entry_id,
       coalesce(spliced, 'NULL') AS single_line,
       CASE WHEN param_text IS NULL THEN 'NULL' WHEN has_go THEN spliced ELSE raw_literal END AS batch_safe,
       raw_literal AS plain
FROM base
