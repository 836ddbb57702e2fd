-- uses: lines
SELECT platform, row_no, order_id, sku, item_total, shipping, tax, 'USD' AS currency, created_at,
       first(total) OVER own_order AS total, first(platform_fee) OVER own_order AS platform_fee
FROM lines
WINDOW own_order AS (PARTITION BY platform, order_id ORDER BY row_no)
