-- uses: classified, orphans
SELECT settlement_row, platform, order_row, order_id, settled_amount, difference, class_code, subtag
FROM classified
WHERE has_settlement
UNION ALL
SELECT settlement_row, NULL, NULL, order_id, settled_amount, NULL, 'orphan', ''
FROM orphans
