-- uses: classified
SELECT platform, order_id, settlement_row, trade_day, row_number() OVER so_far AS payment_no,
       settled_amount, sum(settled_amount) OVER so_far AS settled_to_date,
       expected_net - settled_to_date AS balance
FROM classified
WHERE has_settlement AND order_id IS NOT NULL
WINDOW so_far AS (PARTITION BY platform, order_id ORDER BY trade_day NULLS LAST, settlement_row)
