-- Offset of each piece inside its run of equal xpaths (null equals null), colour cycling over 5.
WITH s AS (
    SELECT contract_id, window_idx, token_pos, xpath, length(token) AS len,
           row_number() OVER (PARTITION BY contract_id ORDER BY window_idx, token_pos) AS rn,
           lag(xpath) OVER (PARTITION BY contract_id ORDER BY window_idx, token_pos) AS prev_x
    FROM token_logits WHERE token NOT IN ('<s>', '</s>')
), r AS (
    SELECT *, sum(CASE WHEN rn = 1 OR xpath IS DISTINCT FROM prev_x THEN 1 ELSE 0 END)
                  OVER (PARTITION BY contract_id ORDER BY rn) AS run
    FROM s
)
SELECT contract_id, window_idx, token_pos,
       CAST(coalesce(sum(len) OVER (PARTITION BY contract_id, run ORDER BY rn
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS "offset",
       CAST((row_number() OVER (PARTITION BY contract_id, run ORDER BY rn) - 1) % 5 AS INTEGER) AS colour_idx
FROM r
