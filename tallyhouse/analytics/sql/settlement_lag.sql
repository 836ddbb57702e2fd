-- uses: order_payments
SELECT platform, date_trunc('month', order_day)::DATE AS order_month, count(*) AS order_count,
       avg(lag) AS mean_days,
       list(lag ORDER BY lag)[ceil(0.5 * count(*))::BIGINT] AS median_days,
       list(lag ORDER BY lag)[ceil(0.95 * count(*))::BIGINT] AS p95_days,
       max(lag) AS max_days
FROM (SELECT *, (first_trade_day - order_day)::INTEGER AS lag FROM order_payments)
WHERE order_id IS NOT NULL AND lag IS NOT NULL
GROUP BY ALL
