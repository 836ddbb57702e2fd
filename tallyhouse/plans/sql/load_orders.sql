-- uses: first_lines
SELECT platform, order_row, order_id, shop_id, order_day, total, platform_fee, 'USD' AS currency
FROM first_lines
