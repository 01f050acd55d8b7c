-- Consecutive windows of at most 512 pieces over each contract's non-special pieces.
WITH n AS (
    SELECT contract_id, count(*) AS n FROM token_logits
    WHERE token NOT IN ('<s>', '</s>') GROUP BY 1
), w AS (
    SELECT contract_id, n, unnest(range(0, CAST(ceil(n / 512.0) AS BIGINT))) AS k
    FROM n
)
SELECT contract_id, CAST(k AS INTEGER) AS "window",
       CAST(k * 512 AS INTEGER) AS "start",
       CAST(least(k * 512 + 512, n) AS INTEGER) AS "end",
       CAST(least(k * 512 + 512, n) - k * 512 AS INTEGER) AS n_tokens
FROM w
