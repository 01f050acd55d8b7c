-- Contracts with a nodes file and a main highlights file (by file name) and no registry row.
WITH names AS (
    SELECT regexp_extract(file_path, '([^/]*)$', 1) AS name,
           contains(file_path, '/') AND regexp_extract(file_path, '([^/]*)/[^/]*$', 1) = 'edits' AS is_edits
    FROM (SELECT file_path FROM node_exports UNION ALL SELECT file_path FROM highlight_exports)
), ids AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(name, '^contract_([0-9]+)_all_nodes\.json$', 1), '') AS BIGINT) AS node_id,
           TRY_CAST(NULLIF(regexp_extract(name, '^contract_([0-9]+)_highlighted\.json$', 1), '') AS BIGINT) AS hl_id,
           is_edits
    FROM names
)
SELECT DISTINCT node_id AS contract_id FROM ids WHERE node_id IS NOT NULL
INTERSECT
SELECT DISTINCT hl_id FROM ids WHERE hl_id IS NOT NULL AND NOT is_edits
EXCEPT
SELECT contract_id FROM tagged_contracts
