-- Contracts whose registry rows carry two or more normalised splits.
SELECT contract_id, list_sort(list_distinct(list(lower(regexp_replace(split, '^\s+|\s+$', '', 'g'))))) AS splits
FROM tagged_contracts
GROUP BY 1
HAVING count(DISTINCT lower(regexp_replace(split, '^\s+|\s+$', '', 'g'))) >= 2
