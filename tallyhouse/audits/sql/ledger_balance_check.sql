-- uses: ledger
SELECT settlement_row, shop_id, transaction_id, settled_amount,
       round_even((income::DECIMAL(19, 4) - outlay - channel_fee) * exchange_rate, 2)
           ::DECIMAL(38, 2) AS computed_amount,
       settled_amount - computed_amount::DECIMAL(38, 4) AS gap
FROM ledger
WHERE abs(gap) > 0.01
