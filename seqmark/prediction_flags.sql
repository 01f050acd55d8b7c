-- Mismatch and section-number flags of every piece with a gold tag.
WITH p AS (
    SELECT contract_id, window_idx, token_pos, gold_label_id,
           CAST(list_position(logits, list_max(list_filter(logits, lambda x: NOT isnan(x)))) - 1 AS INTEGER) AS pred_label_id
    FROM token_logits
    WHERE token NOT IN ('<s>', '</s>') AND gold_label_id <> -100
), t AS (
    SELECT p.contract_id, p.window_idx, p.token_pos, pt.tag AS pred_tag, gt.tag AS gold_tag
    FROM p
    LEFT JOIN tag_labels pt ON pt.label_id = p.pred_label_id
    JOIN tag_labels gt ON gt.label_id = p.gold_label_id
), c AS (
    SELECT *, CASE WHEN pred_tag IS NOT NULL AND pred_tag <> 'o'
                   THEN substr(pred_tag, strpos(pred_tag, '_') + 1) END AS pred_code
    FROM t
)
SELECT contract_id, window_idx, token_pos, pred_tag, gold_tag,
       pred_tag IS DISTINCT FROM gold_tag AS mismatch,
       pred_code,
       coalesce(pred_code IN ('sn', 'ssn', 'sssn', 'ssssn', 'tn'), false) AS is_section_number
FROM c
