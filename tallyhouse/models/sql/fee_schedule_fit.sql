-- uses: first_lines
WITH charged AS (FROM first_lines WHERE total > 0 AND platform_fee > 0)
SELECT shop_id, platform, order_count, fee_rate, fixed_fee,
       count(*) FILTER (round(platform_fee - fixed_fee - fee_rate * total, 6) > 2) AS overcharged_count
FROM charged
JOIN (
    SELECT shop_id, platform, count(*) AS order_count, regr_slope(platform_fee, total) AS fee_rate,
           regr_intercept(platform_fee, total) AS fixed_fee
    FROM charged
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT total) > 1
) USING (shop_id, platform)
GROUP BY ALL
