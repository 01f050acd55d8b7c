-- Predicted tag (NaN-ignoring argmax, first of ties) and gold tag per non-special piece.
WITH p AS (
    SELECT contract_id, window_idx, token_pos, token, xpath, gold_label_id,
           CAST(list_position(logits, list_max(list_filter(logits, lambda x: NOT isnan(x)))) - 1 AS INTEGER) AS pred_label_id
    FROM token_logits
    WHERE token NOT IN ('<s>', '</s>')
)
SELECT p.contract_id, p.window_idx, p.token_pos, p.token, p.xpath, p.pred_label_id,
       pt.tag AS pred_tag,
       CASE WHEN p.gold_label_id <> -100 THEN gt.tag END AS gold_tag
FROM p
LEFT JOIN tag_labels pt ON pt.label_id = p.pred_label_id
LEFT JOIN tag_labels gt ON gt.label_id = p.gold_label_id
