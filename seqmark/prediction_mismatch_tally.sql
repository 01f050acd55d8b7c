-- Per gold tag: pieces carrying it and how many of them the prediction gets wrong.
WITH p AS (
    SELECT gold_label_id,
           CAST(list_position(logits, list_max(list_filter(logits, lambda x: NOT isnan(x)))) - 1 AS INTEGER) AS pred_label_id
    FROM token_logits
    WHERE token NOT IN ('<s>', '</s>') AND gold_label_id <> -100
), t AS (
    SELECT gt.tag AS gold_tag, pt.tag AS pred_tag
    FROM p
    JOIN tag_labels gt ON gt.label_id = p.gold_label_id
    LEFT JOIN tag_labels pt ON pt.label_id = p.pred_label_id
)
SELECT gold_tag, CAST(count(*) AS BIGINT) AS n_pieces,
       CAST(count(*) FILTER (WHERE pred_tag IS DISTINCT FROM gold_tag) AS BIGINT) AS n_mismatch
FROM t GROUP BY 1
