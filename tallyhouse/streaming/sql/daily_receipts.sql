-- uses: ledger
SELECT trade_day, settlement_currency, count(*) FILTER (NOT late) AS row_count,
       coalesce(sum(settled_amount) FILTER (NOT late), 0) AS settled_amount,
       coalesce(sum(channel_fee) FILTER (NOT late), 0) AS channel_fee,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(settled_amount) FILTER (late), 0) AS late_amount
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE - trade_day > 7 AS late FROM ledger)
WHERE trade_day IS NOT NULL
GROUP BY ALL
