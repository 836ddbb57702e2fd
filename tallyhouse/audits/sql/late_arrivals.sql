-- uses: lines, ledger
SELECT source, business_month, count(*) AS row_count, count(*) FILTER (is_late) AS late_count,
       count(DISTINCT shop_id) FILTER (is_late) AS late_shop_count,
       max(load_day - own_day)::INTEGER AS max_delay_days
FROM (
    SELECT *, date_trunc('month', own_day)::DATE AS business_month,
           make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
           load_day > business_month + INTERVAL 1 MONTH + INTERVAL 2 DAY AS is_late
    FROM (
        SELECT platform AS source, order_day AS own_day, shop_id, loaded_at FROM lines
        UNION ALL
        SELECT 'ledger', trade_day, shop_id, loaded_at FROM ledger
    )
)
GROUP BY ALL
