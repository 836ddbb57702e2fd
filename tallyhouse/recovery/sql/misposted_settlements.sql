-- uses: shop_orders, ledger
SELECT settlement_row, o.shop_id AS owner_shop_id, o.platform, l.shop_id AS booked_shop_id,
       l.order_id, settled_amount, (o.expected_net - settled_amount)::DECIMAL(20, 4) AS difference
FROM (FROM ledger ANTI JOIN shop_orders USING (shop_id, order_id)) l
JOIN shop_orders o ON o.order_id = l.order_id
