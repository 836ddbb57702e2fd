-- uses: shop_orders, ledger
SELECT o.*, settlement_row, coalesce(s.threshold, 2.00) AS shop_threshold,
       (expected_net - coalesce(settled_amount, 0))::DECIMAL(20, 4) AS difference,
       CASE WHEN settlement_row IS NULL THEN 'missing'
            WHEN abs(difference) > shop_threshold THEN 'pending'
            WHEN channel_fee > 0 AND abs(abs(difference) - channel_fee) <= 0.01 THEN 'fee'
            WHEN abs(difference) < shop_threshold THEN 'matched'
            ELSE 'pending' END AS class_code
FROM shop_orders o
LEFT JOIN shops s ON s.shop_id = o.shop_id
LEFT JOIN ledger l ON l.shop_id = o.shop_id AND l.order_id IS NOT DISTINCT FROM o.order_id
