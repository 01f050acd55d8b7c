-- Gold and predicted counts per tag, zero counts included.
WITH p AS (
    SELECT CAST(list_position(logits, list_max(list_filter(logits, lambda x: NOT isnan(x)))) - 1 AS INTEGER) AS pred_label_id
    FROM token_logits WHERE token NOT IN ('<s>', '</s>')
)
SELECT t.tag,
       CAST((SELECT count(*) FROM token_logits g WHERE g.gold_label_id = t.label_id) AS BIGINT) AS n_gold,
       CAST((SELECT count(*) FROM p WHERE p.pred_label_id = t.label_id) AS BIGINT) AS n_pred
FROM tag_labels t
