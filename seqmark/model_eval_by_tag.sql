-- Per-tag precision, recall and F1 over pieces with a gold tag.
WITH p AS (
    SELECT CAST(list_position(logits, list_max(list_filter(logits, lambda x: NOT isnan(x)))) - 1 AS INTEGER) AS pred_label_id,
           gold_label_id
    FROM token_logits
    WHERE token NOT IN ('<s>', '</s>') AND gold_label_id <> -100
), e AS (
    SELECT pt.tag AS pred_tag, gt.tag AS gold_tag
    FROM p
    LEFT JOIN tag_labels pt ON pt.label_id = p.pred_label_id
    JOIN tag_labels gt ON gt.label_id = p.gold_label_id
), c AS (
    SELECT t.tag,
           CAST((SELECT count(*) FROM e WHERE e.gold_tag = t.tag) AS BIGINT) AS n_gold,
           CAST((SELECT count(*) FROM e WHERE e.pred_tag = t.tag) AS BIGINT) AS n_pred,
           CAST((SELECT count(*) FROM e WHERE e.pred_tag = t.tag AND e.gold_tag = t.tag) AS BIGINT) AS n_correct
    FROM tag_labels t
), pr AS (
    SELECT *, CASE WHEN n_pred > 0 THEN n_correct / n_pred END AS precision,
              CASE WHEN n_gold > 0 THEN n_correct / n_gold END AS recall
    FROM c
)
SELECT tag, n_gold, n_pred, n_correct, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
