-- uses: ledger
SELECT settlement_row, shop_id, currency, trade_month, exchange_rate,
       quantile_disc(exchange_rate, 0.5) OVER (PARTITION BY currency, trade_month) AS median_rate,
       settled_amount
FROM (
    SELECT *, date_trunc('month', trade_day)::DATE AS trade_month,
           translate(trim(settlement_currency, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency
    FROM ledger
    WHERE trade_day IS NOT NULL AND exchange_rate > 0 AND currency <> ''
)
QUALIFY abs(exchange_rate - median_rate) > 0.03 * median_rate::DECIMAL(24, 6)
