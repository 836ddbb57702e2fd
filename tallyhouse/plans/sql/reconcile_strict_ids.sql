-- uses: classified, orphans
SELECT platform, order_row, settlement_row, order_id, expected_net, settled_amount, difference,
       class_code
FROM classified
WHERE order_id IS NOT NULL
UNION ALL
SELECT platform, order_row, NULL, NULL, expected_net, NULL, expected_net, 'missing'
FROM first_lines
WHERE order_id IS NULL
UNION ALL
SELECT NULL, NULL, settlement_row, order_id, NULL, settled_amount, NULL, 'orphan'
FROM ledger
WHERE order_id IS NULL OR settlement_row IN (SELECT settlement_row FROM orphans)
