-- Published files with a managed extension, decoded as UTF-8, a leading BOM removed.
SELECT path,
       CASE WHEN starts_with(decode(content), chr(65279)) THEN substring(decode(content), 2)
            ELSE decode(content) END AS content
FROM published_files
WHERE lower(path) LIKE '%.sql' OR lower(path) LIKE '%.jsonl' OR lower(path) LIKE '%.json'
   OR lower(path) LIKE '%.txt'
