SELECT 'shopify' AS platform, 1 AS platform_rank, row_no, shop_id, loaded_at,
       order_name AS order_id, created_at, sku, item_total, shipping, tax, total,
       transaction_fee AS platform_fee, payment_status AS status, gateway, payout_id,
       NULL::VARCHAR AS fulfilment_fee
FROM shopify_lines
UNION ALL
SELECT 'amazon', 2, row_no, shop_id, loaded_at, amazon_order_id, purchase_date, sku, item_price,
       shipping_price, tax_price, total, commission, NULL, NULL, settlement_id, fba_fees
FROM amazon_lines
UNION ALL
SELECT 'tiktok', 3, row_no, shop_id, loaded_at, order_id, create_time, product_code, subtotal,
       delivery_fee, sales_tax, gross_amount, platform_fee, order_status, NULL, NULL, NULL
FROM tiktok_lines
