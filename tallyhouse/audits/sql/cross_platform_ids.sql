-- uses: order_payments
SELECT order_id,
       string_agg(platform, ',' ORDER BY list_position(['shopify', 'amazon', 'tiktok'], platform))
           AS platforms,
       sum(expected_net) AS expected_net, max(settlement_count) AS settlement_count,
       max(settled_amount) AS settled_amount,
       sum(settled_amount) - max(settled_amount) AS overcounted_amount
FROM order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
