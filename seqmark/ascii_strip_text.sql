-- Node texts (line feeds as spaces) reduced to ASCII, with the number of removed characters.
WITH ranked AS (
    SELECT contract_id, payload,
           row_number() OVER (PARTITION BY contract_id ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM node_exports
), cur AS (
    SELECT contract_id,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.xpaths') END AS xj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.segmentedTexts') END AS tj
    FROM ranked WHERE rn = 1
), arr AS (
    SELECT contract_id,
           CASE WHEN json_valid(xj) AND json_type(xj) = 'ARRAY' THEN from_json(xj, '["VARCHAR"]') END AS xs,
           CASE WHEN json_valid(tj) AND json_type(tj) = 'ARRAY' THEN from_json(tj, '["VARCHAR"]') END AS ts
    FROM cur
), good AS (
    SELECT contract_id, xs, ts FROM arr
    WHERE xs IS NOT NULL AND ts IS NOT NULL AND len(xs) = len(ts)
      AND NOT list_bool_or(list_transform(xs, lambda x: x IS NULL))
      AND NOT list_bool_or(list_transform(ts, lambda t: t IS NULL))
), pairs AS (
    SELECT contract_id, unnest(range(len(xs))) AS k, xs, ts FROM good
), kept AS (
    SELECT contract_id, k, xs[k + 1] AS xpath, ts[k + 1] AS text FROM pairs
    WHERE NOT (xs[k + 1] = '' OR contains(xs[k + 1], '/script') OR contains(xs[k + 1], '/noscript'))
)
SELECT contract_id, CAST(row_number() OVER (PARTITION BY contract_id ORDER BY k) - 1 AS INTEGER) AS node_order,
       regexp_replace(replace(text, chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text,
       CAST(length(list_filter(string_split(text, ''), lambda ch: unicode(ch) > 127)) AS INTEGER) AS n_removed
FROM kept
