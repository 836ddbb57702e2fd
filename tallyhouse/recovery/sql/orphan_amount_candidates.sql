-- uses: orphans, unpaid
SELECT settlement_row, platform, order_row, shop_id,
       (expected_net - settled_amount)::DECIMAL(20, 4) AS difference,
       (trade_day - order_day)::INTEGER AS lag_days
FROM orphans JOIN unpaid USING (shop_id)
WHERE abs(difference) <= 2 AND lag_days BETWEEN 0 AND 14
