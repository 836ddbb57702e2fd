-- uses: shop_orders, ledger
SELECT shop_id, business_day, sum(expected) AS expected_net, sum(settled) AS settled_amount,
       sum(sum(expected) - sum(settled)) OVER (PARTITION BY shop_id ORDER BY business_day)
           AS open_balance
FROM (
    SELECT shop_id, order_day AS business_day, expected_net AS expected, 0 AS settled FROM shop_orders
    UNION ALL
    SELECT shop_id, trade_day, 0, settled_amount FROM ledger
)
WHERE business_day IS NOT NULL
GROUP BY shop_id, business_day
