-- uses: ledger
SELECT settlement_row, order_id, settled_amount, lag(settlement_row) OVER alike AS previous_row,
       (trade_day - lag(trade_day) OVER alike)::INTEGER AS days_apart,
       if(transaction_id IS NOT DISTINCT FROM lag(transaction_id) OVER alike,
          'repeated_row', 'second_payment') AS kind
FROM ledger
WHERE order_id IS NOT NULL AND trade_day IS NOT NULL AND settled_amount > 0
WINDOW alike AS (PARTITION BY order_id, settled_amount ORDER BY trade_day, settlement_row)
QUALIFY days_apart <= 3
