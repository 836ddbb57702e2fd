-- uses: classified
SELECT platform, order_row, settlement_row, settlement_currency, class_code,
       (sign(settled_amount) * cents)::DECIMAL(30, 0) * 0.01::DECIMAL(8, 2) AS usd_amount,
       expected_net - usd_amount::DECIMAL(38, 4) AS usd_difference,
       CASE WHEN abs(usd_difference) > 2 THEN 'pending'
            WHEN channel_fee > 0 AND abs(abs(usd_difference) - channel_fee) <= 0.01 THEN 'fee'
            WHEN abs(usd_difference) < 2 THEN 'matched'
            ELSE 'pending' END AS usd_class_code
FROM (
    SELECT *, (abs(settled_amount)::DECIMAL(28, 4) * 100000000)::HUGEINT AS dividend,
           (exchange_rate::DECIMAL(28, 6) * 1000000)::HUGEINT AS divisor,
           dividend // divisor AS whole, 2 * (dividend % divisor) AS twice_rest,
           whole + (twice_rest + whole % 2 > divisor)::INTEGER AS cents
    FROM classified
    WHERE exchange_rate > 0 AND exchange_rate <> 1
)
