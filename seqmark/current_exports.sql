-- The current file per contract and kind: latest exported_at, ties to the larger export_id.
WITH f AS (
    SELECT contract_id, 'nodes' AS kind, export_id, exported_at FROM node_exports
    UNION ALL
    SELECT contract_id,
           CASE WHEN regexp_matches(file_path, '(^|/)edits/') THEN 'edits' ELSE 'highlights' END,
           export_id, exported_at
    FROM highlight_exports
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, kind
                                 ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM f
), versions AS (
    SELECT contract_id, kind, CAST(count(DISTINCT export_id) AS BIGINT) AS n_versions
    FROM f GROUP BY 1, 2
)
SELECT r.contract_id, r.kind, r.export_id, r.exported_at, v.n_versions
FROM ranked r JOIN versions v USING (contract_id, kind)
WHERE r.rn = 1
