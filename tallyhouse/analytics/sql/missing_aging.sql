-- uses: unpaid
SELECT shop_id, platform,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 60 THEN '31-60' ELSE '61+' END AS age_band,
       count(*) AS order_count, sum(abs(expected_net)) AS missing_amount,
       min(order_day) AS oldest_day
FROM (SELECT *, DATE '2026-06-30' - order_day AS age FROM unpaid)
GROUP BY ALL
