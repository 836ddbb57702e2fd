-- uses: order_payments
WITH latest AS (
    SELECT platform, order_id,
           coalesce(nullif(translate(trim(COLUMNS('^(status|gateway)$'), ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS "\1"
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY platform, order_id ORDER BY row_no DESC) = 1
)
SELECT o.platform, status, gateway, count(*) AS order_count, sum(expected_net) AS expected_net,
       count(*) FILTER (settlement_count = 0) AS missing_count,
       coalesce(sum(abs(expected_net)) FILTER (settlement_count = 0), 0) AS missing_amount,
       sum(settled_amount) AS settled_amount
FROM order_payments o
JOIN latest l ON o.platform = l.platform AND o.order_id IS NOT DISTINCT FROM l.order_id
GROUP BY ALL
