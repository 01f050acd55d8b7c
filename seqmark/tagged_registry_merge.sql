-- One current entry per contract: latest tagged_at, ties to the smallest normalised split.
WITH r AS (
    SELECT contract_id, tagged_at, split,
           lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS norm
    FROM tagged_contracts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY tagged_at DESC, norm ASC) AS rn
    FROM r
), n AS (
    SELECT contract_id, CAST(count(*) AS BIGINT) AS n_entries
    FROM (SELECT DISTINCT contract_id, split, tagged_at FROM tagged_contracts) GROUP BY 1
)
SELECT ranked.contract_id, norm AS split, tagged_at, n.n_entries
FROM ranked JOIN n USING (contract_id)
WHERE rn = 1
