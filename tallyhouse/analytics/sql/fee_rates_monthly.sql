-- uses: order_payments
WITH months AS (
    SELECT *, (platform_fee + fulfilment_fee + channel_fee) / nullif(total, 0) AS fee_rate
    FROM (
        SELECT platform, date_trunc('month', order_day)::DATE AS order_month, sum(total) AS total,
               sum(platform_fee) AS platform_fee, sum(fulfilment_fee) AS fulfilment_fee,
               sum(channel_fee) AS channel_fee
        FROM order_payments
        WHERE order_day IS NOT NULL
        GROUP BY ALL
    )
)
SELECT m.*, before.fee_rate AS previous_rate
FROM months m
LEFT JOIN months before
    ON before.platform = m.platform AND before.order_month = m.order_month - INTERVAL 1 MONTH
