-- uses: ledger
SELECT transaction_id, settlement_row, order_id, trade_day, channel_fee, settled_amount,
       count(*) OVER versions AS version_count, first(settled_amount) OVER versions AS first_amount
FROM ledger
WHERE transaction_id IS NOT NULL
WINDOW versions AS (PARTITION BY transaction_id ORDER BY settlement_row)
QUALIFY lead(settlement_row) OVER versions IS NULL
