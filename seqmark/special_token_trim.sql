-- Pieces strictly between the first and last special piece of their window.
WITH b AS (
    SELECT *, min(CASE WHEN token IN ('<s>', '</s>') THEN token_pos END)
                  OVER (PARTITION BY contract_id, window_idx) AS f,
              max(CASE WHEN token IN ('<s>', '</s>') THEN token_pos END)
                  OVER (PARTITION BY contract_id, window_idx) AS l
    FROM token_logits
)
SELECT token_row_id, contract_id, window_idx, token_pos, token
FROM b WHERE token_pos > f AND token_pos < l
