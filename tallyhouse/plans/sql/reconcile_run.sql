-- uses: classified
SELECT platform, order_row, settlement_row, order_id, total, platform_fee, expected_net,
       transaction_id, settled_amount, channel_fee, exchange_rate, has_settlement, difference,
       class_code, classification, subtag
FROM classified
