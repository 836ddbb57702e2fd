-- uses: ledger
SELECT settlement_row, shop_id, transaction_id, order_id, trade_date, trade_day, income, outlay,
       channel_fee, exchange_rate, settled_amount, settlement_currency
FROM ledger
