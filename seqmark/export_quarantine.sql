-- Contracts that cannot be processed, with every reason, sorted.
WITH n_ranked AS (
    SELECT contract_id, payload,
           row_number() OVER (PARTITION BY contract_id ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM node_exports
), n_cur AS (
    SELECT contract_id,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.xpaths') END AS xj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.segmentedTexts') END AS tj
    FROM n_ranked WHERE rn = 1
), n_arr AS (
    SELECT contract_id,
           CASE WHEN json_valid(xj) AND json_type(xj) = 'ARRAY' THEN from_json(xj, '["VARCHAR"]') END AS xs,
           CASE WHEN json_valid(tj) AND json_type(tj) = 'ARRAY' THEN from_json(tj, '["VARCHAR"]') END AS ts
    FROM n_cur
),
h_f AS (
    SELECT contract_id, export_id, exported_at, payload,
           CASE WHEN regexp_matches(file_path, '(^|/)edits/') THEN 'edits' ELSE 'main' END AS source
    FROM highlight_exports
), h_cur AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, source
                                 ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM h_f
), h_texts AS (
    SELECT contract_id, source,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.xpaths') END AS xj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.segmentedTexts') END AS sj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.labels') END AS lj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.texts') END AS tj,
           CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.c') END AS cj
    FROM h_cur WHERE rn = 1
), h_lists AS (
    SELECT contract_id, source,
           CASE WHEN json_valid(xj) AND json_type(xj) = 'ARRAY' THEN from_json(xj, '["JSON"]') END AS xs,
           CASE WHEN json_valid(sj) AND json_type(sj) = 'ARRAY' THEN from_json(sj, '["JSON"]') END AS ss,
           CASE WHEN json_valid(lj) AND json_type(lj) = 'ARRAY' THEN from_json(lj, '["JSON"]') END AS ls,
           CASE WHEN json_valid(tj) AND json_type(tj) = 'ARRAY' THEN from_json(tj, '["JSON"]') END AS ts,
           CASE WHEN json_valid(cj) AND json_type(cj) = 'ARRAY' THEN from_json(cj, '["JSON"]') END AS cs
    FROM h_texts
), h_files AS (
    SELECT *, xs IS NOT NULL AND ss IS NOT NULL AND ls IS NOT NULL AND ts IS NOT NULL AND cs IS NOT NULL
              AND len(ss) = len(xs) AND len(ls) = len(xs) AND len(ts) = len(xs) AND len(cs) = len(xs) AS ok
    FROM h_lists
), h_good AS (
    SELECT m.contract_id, m.xs AS mx, m.ss AS ms, m.ls AS ml, m.cs AS mc,
           e.xs AS ex, e.ss AS es, e.ls AS el, e.cs AS ec, e.ts AS et, m.ts AS mt
    FROM h_files m LEFT JOIN h_files e ON e.contract_id = m.contract_id AND e.source = 'edits'
    WHERE m.source = 'main' AND m.ok AND (e.contract_id IS NULL OR e.ok)
), h_slots AS (
    SELECT contract_id, 'main' AS source, k AS slot_idx, mx[k + 1] AS x, ms[k + 1] AS s,
           ml[k + 1] AS l, mt[k + 1] AS t, mc[k + 1] AS c
    FROM (SELECT *, unnest(range(len(mx))) AS k FROM h_good)
    UNION ALL
    SELECT contract_id, 'edits', len(mx) + k, ex[k + 1], es[k + 1], el[k + 1], et[k + 1], ec[k + 1]
    FROM (SELECT *, unnest(range(len(ex))) AS k FROM h_good WHERE ex IS NOT NULL)
), h_marked AS (
    SELECT *, coalesce(json_extract_string(x, '$') IN ('DEL', 'DELETED'), false)
              OR coalesce(json_extract_string(s, '$') IN ('DEL', 'DELETED'), false)
              OR coalesce(json_extract_string(l, '$') IN ('DEL', 'DELETED'), false)
              OR coalesce(json_extract_string(t, '$') IN ('DEL', 'DELETED'), false)
              OR coalesce(json_extract_string(c, '$') IN ('DEL', 'DELETED'), false) AS is_deleted
    FROM h_slots
), h_decoded AS (
    SELECT contract_id, slot_idx, source, is_deleted, json_extract_string(l, '$') AS label,
           CASE WHEN NOT is_deleted AND json_type(x) = 'ARRAY' THEN from_json(x, '["VARCHAR"]') END AS xpaths,
           CASE WHEN NOT is_deleted AND json_type(s) = 'ARRAY' THEN from_json(s, '["VARCHAR"]') END AS texts,
           CASE WHEN NOT is_deleted AND json_type(c) = 'ARRAY'
                THEN list_transform(from_json(c, '["VARCHAR"]'),
                                    lambda v: CASE WHEN isnan(TRY_CAST(regexp_replace(v, 'px$', '') AS DOUBLE)) THEN NULL
                                                   ELSE TRY_CAST(regexp_replace(v, 'px$', '') AS DOUBLE) END)
           END AS coords
    FROM h_marked
),
seen AS (
    SELECT contract_id FROM node_exports UNION SELECT contract_id FROM highlight_exports
), node_ok AS (
    SELECT contract_id, xs IS NOT NULL AND ts IS NOT NULL AND len(xs) = len(ts)
           AND NOT list_bool_or(list_transform(xs, lambda x: x IS NULL))
           AND NOT list_bool_or(list_transform(ts, lambda t: t IS NULL)) AS ok
    FROM n_arr
), main AS (SELECT contract_id, ok FROM h_files WHERE source = 'main'),
   edits AS (SELECT contract_id, ok FROM h_files WHERE source = 'edits'),
live AS (SELECT * FROM h_decoded WHERE NOT is_deleted),
reasons AS (
    SELECT s.contract_id, 'nodes_missing' AS reason FROM seen s
    WHERE s.contract_id NOT IN (SELECT contract_id FROM node_ok)
    UNION ALL SELECT contract_id, 'nodes_bad' FROM node_ok WHERE NOT coalesce(ok, false)
    UNION ALL SELECT s.contract_id, 'highlights_missing' FROM seen s
    WHERE s.contract_id NOT IN (SELECT contract_id FROM main)
    UNION ALL SELECT contract_id, 'highlights_bad' FROM main WHERE NOT coalesce(ok, false)
    UNION ALL SELECT contract_id, 'highlights_bad' FROM edits WHERE NOT coalesce(ok, false)
    UNION ALL SELECT contract_id, 'length_mismatch' FROM live
    WHERE len(xpaths) IS DISTINCT FROM len(texts)
    UNION ALL SELECT contract_id, 'bad_label' FROM live
    WHERE label IS NULL OR label NOT IN ('t', 'tn', 'n', 'st', 'sn', 'sst', 'ssn', 'ssst', 'sssn', 'ssssn', 'sssst')
)
SELECT contract_id, list_sort(list_distinct(list(reason))) AS reasons FROM reasons GROUP BY contract_id
