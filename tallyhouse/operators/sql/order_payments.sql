-- uses: classified
SELECT platform, order_row, order_id, order_day, payout_id, total, platform_fee, fulfilment_fee,
       expected_net, count(settlement_row) AS settlement_count,
       coalesce(sum(settled_amount), 0) AS settled_amount,
       coalesce(sum(channel_fee), 0) AS channel_fee, min(trade_day) AS first_trade_day,
       bool_or(class_code = 'pending') AS is_pending
FROM classified
GROUP BY ALL
