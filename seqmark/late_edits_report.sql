-- Edits files older than the current main file, and deletions logged before it.
WITH f AS (
    SELECT contract_id,
           CASE WHEN regexp_matches(file_path, '(^|/)edits/') THEN 'edits' ELSE 'highlights' END AS kind,
           export_id, exported_at
    FROM highlight_exports
), cur AS (
    SELECT contract_id, kind, exported_at,
           row_number() OVER (PARTITION BY contract_id, kind ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM f
), m AS (SELECT contract_id, exported_at FROM cur WHERE rn = 1 AND kind = 'highlights'),
   e AS (SELECT contract_id, exported_at FROM cur WHERE rn = 1 AND kind = 'edits')
SELECT e.contract_id, 'edits_before_main' AS kind, CAST(1 AS BIGINT) AS n
FROM e JOIN m USING (contract_id) WHERE e.exported_at < m.exported_at
UNION ALL
SELECT d.contract_id, 'deletion_before_export', CAST(count(DISTINCT d.deletion_id) AS BIGINT)
FROM box_deletions d JOIN m USING (contract_id)
WHERE d.deleted_at <= m.exported_at
GROUP BY 1
