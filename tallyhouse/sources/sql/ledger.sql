-- uses: raw_ledger, null_tokens
SELECT settlement_row, shop_id, loaded_at, trade_date, settlement_currency,
       CASE WHEN transaction_id NOT IN (FROM null_tokens) THEN transaction_id END AS transaction_id,
       CASE WHEN order_id NOT IN (FROM null_tokens) THEN order_id END AS order_id,
       coalesce(try_cast(regexp_extract(
           COLUMNS('^(income|outlay|channel_fee|settled_amount)$'),
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
       ) AS DECIMAL(18, 4)), 0) AS "\1",
       coalesce(try_cast(regexp_extract(
           exchange_rate, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
       ) AS DECIMAL(18, 6)), 0) AS exchange_rate,
       CASE WHEN regexp_matches(trade_date, '^\d{4}-\d\d-\d\d') AND trade_date NOT LIKE '0000%'
            THEN try_cast(left(trade_date, 10) AS DATE) END AS trade_day
FROM raw_ledger
