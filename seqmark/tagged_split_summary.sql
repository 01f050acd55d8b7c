-- Contracts per resolved split.
WITH r AS (
    SELECT contract_id, lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS norm,
           row_number() OVER (PARTITION BY contract_id
                              ORDER BY tagged_at DESC, lower(regexp_replace(split, '^\s+|\s+$', '', 'g'))) AS rn
    FROM tagged_contracts
)
SELECT norm AS split, CAST(count(*) AS BIGINT) AS n_contracts FROM r WHERE rn = 1 GROUP BY 1
