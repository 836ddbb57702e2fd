-- uses: order_payments
WITH waits AS (
    SELECT platform, coalesce(first_trade_day <= DATE '2026-06-29', false) AS paid,
           greatest(if(paid, first_trade_day, DATE '2026-06-29') - order_day, 0)::INTEGER AS wait_days
    FROM order_payments
    WHERE order_id IS NOT NULL AND order_day <= DATE '2026-06-29'
)
SELECT *, product(1 - paid_count / at_risk) OVER (PARTITION BY platform ORDER BY wait_days)
              AS unpaid_chance
FROM (
    SELECT platform, wait_days,
           (SELECT count(*) FROM waits w
            WHERE w.platform = p.platform AND w.wait_days >= p.wait_days) AS at_risk,
           paid_count
    FROM (SELECT platform, wait_days, count(*) AS paid_count FROM waits WHERE paid GROUP BY ALL) p
)
