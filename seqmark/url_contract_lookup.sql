-- Each saved page's URL resolved through the URL map (exact match).
SELECT p.page_id, p.contract_id, u.contract_id AS mapped_contract_id,
       coalesce(u.contract_id = p.contract_id, false) AS agrees
FROM contract_pages p LEFT JOIN page_urls u ON u.url = p.url
