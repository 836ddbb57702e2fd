-- uses: order_payments
SELECT platform, payout_id, count(*) AS order_count,
       count(*) FILTER (settlement_count = 0) AS missing_count, sum(expected_net) AS expected_net,
       sum(settled_amount) AS settled_amount, sum(channel_fee) AS channel_fee,
       sum(expected_net - settled_amount) AS difference
FROM order_payments
WHERE platform IN ('shopify', 'amazon')
GROUP BY ALL
