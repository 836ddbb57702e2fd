-- uses: lines, ledger
SELECT *, coalesce(sum(order_count) OVER (PARTITION BY shop_id), 0)::BIGINT AS shop_order_count
FROM (
    SELECT shop_id, platform AS source, count(*) AS row_count,
           count(DISTINCT [order_id]) AS order_count, count(*) - count(order_id) AS null_id_count
    FROM lines
    GROUP BY ALL
    UNION ALL
    SELECT shop_id, 'ledger', count(*), NULL, count(*) - count(order_id)
    FROM ledger
    GROUP BY shop_id
)
