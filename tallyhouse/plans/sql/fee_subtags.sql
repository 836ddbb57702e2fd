-- uses: classified
SELECT platform, order_row, settlement_row, class_code, difference,
       CASE WHEN channel_fits AND platform_fits THEN '复合扣费'
            WHEN platform_fits THEN '平台佣金扣费'
            ELSE '支付渠道手续费' END AS subtag,
       channel_fits OR platform_fits AS explained
FROM (
    SELECT *, channel_fee > 0 AND abs(abs(difference) - channel_fee) <= 0.02 AS channel_fits,
           platform_fee > 0 AND abs(abs(difference) - platform_fee) <= 0.02 AS platform_fits
    FROM classified
    WHERE has_settlement
)
