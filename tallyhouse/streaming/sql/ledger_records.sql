SELECT DISTINCT shop_id, transaction_id, related_order_id, trade_date, income, outlay, fee,
       exchange_rate, settlement_amount, currency
FROM settlements
