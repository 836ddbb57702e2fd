-- uses: first_lines, ledger
WITH counting AS (
    FROM ledger
    QUALIFY transaction_id IS NULL
         OR settlement_row = max(settlement_row) OVER (PARTITION BY transaction_id)
)
SELECT *, expected_net - settled_amount AS difference,
       CASE WHEN settlement_count = 0 THEN 'missing'
            WHEN abs(difference) > 2 THEN 'pending'
            WHEN channel_fee > 0 AND abs(abs(difference) - channel_fee) <= 0.01 THEN 'fee'
            WHEN abs(difference) < 2 THEN 'matched'
            ELSE 'pending' END AS class_code
FROM (
    SELECT platform, order_row, o.order_id, expected_net, count(settlement_row) AS settlement_count,
           coalesce(sum(settled_amount), 0) AS settled_amount,
           coalesce(sum(channel_fee), 0) AS channel_fee
    FROM first_lines o
    LEFT JOIN counting l ON o.order_id IS NOT DISTINCT FROM l.order_id
    GROUP BY ALL
)
