-- Contracts named by export file names, with the kinds of files present.
WITH files AS (
    SELECT 'n' AS tbl, export_id, string_split(file_path, '/') AS parts FROM node_exports
    UNION ALL
    SELECT 'h' AS tbl, export_id, string_split(file_path, '/') AS parts FROM highlight_exports
), ided AS (
    SELECT tbl, export_id, list_contains(parts[1:-2], 'edits') AS is_edits,
           TRY_CAST(NULLIF(regexp_extract(parts[-1], '^contract_([0-9]+)_all_nodes\.json$', 1), '') AS BIGINT) AS node_id,
           TRY_CAST(NULLIF(regexp_extract(parts[-1], '^contract_([0-9]+)_highlighted\.json$', 1), '') AS BIGINT) AS hl_id
    FROM files
)
SELECT coalesce(node_id, hl_id) AS contract_id,
       bool_or(node_id IS NOT NULL) AS has_nodes,
       bool_or(hl_id IS NOT NULL AND NOT is_edits) AS has_highlights,
       bool_or(hl_id IS NOT NULL AND is_edits) AS has_edits,
       CAST(count(DISTINCT tbl || ':' || CAST(export_id AS VARCHAR)) AS BIGINT) AS n_files
FROM ided
WHERE coalesce(node_id, hl_id) IS NOT NULL
GROUP BY 1
