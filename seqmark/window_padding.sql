-- Each 512-piece window of a contract's sequence, padded with <pad>, with its attention mask.
WITH s AS (
    SELECT contract_id, token,
           row_number() OVER (PARTITION BY contract_id ORDER BY window_idx, token_pos) - 1 AS seq_pos
    FROM token_logits WHERE token NOT IN ('<s>', '</s>')
), w AS (
    SELECT contract_id, CAST(seq_pos // 512 AS INTEGER) AS "window",
           list(token ORDER BY seq_pos) AS toks
    FROM s GROUP BY 1, 2
)
SELECT contract_id, "window",
       list_concat(toks, list_transform(range(512 - len(toks)), lambda i: '<pad>')) AS tokens,
       list_concat(list_transform(range(len(toks)), lambda i: CAST(1 AS INTEGER)),
                   list_transform(range(512 - len(toks)), lambda i: CAST(0 AS INTEGER))) AS attention
FROM w
