-- uses: order_payments
SELECT sku, count(*) AS line_count, sum(item_total) AS item_total,
       count(DISTINCT own_order) AS order_count,
       count(DISTINCT own_order) FILTER (settlement_count = 0) AS missing_orders,
       count(DISTINCT own_order) FILTER (is_pending) AS pending_orders,
       coalesce(sum(abs(expected_net) * share) FILTER (settlement_count = 0), 0) AS missing_amount
FROM (
    SELECT sku, item_total, (o.platform, order_row) AS own_order, settlement_count, is_pending,
           expected_net, greatest(item_total, 0) AS weight,
           coalesce(weight / nullif(sum(weight) OVER whole, 0), 1 / count(*) OVER whole) AS share
    FROM lines l
    JOIN order_payments o ON o.platform = l.platform AND o.order_id IS NOT DISTINCT FROM l.order_id
    WINDOW whole AS (PARTITION BY o.platform, order_row)
)
GROUP BY sku
