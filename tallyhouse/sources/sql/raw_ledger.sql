SELECT row_no AS settlement_row, shop_id, loaded_at, transaction_id, related_order_id AS order_id,
       trade_date, income, outlay, fee AS channel_fee, exchange_rate,
       settlement_amount AS settled_amount, currency AS settlement_currency
FROM settlements
