-- uses: shop_classified
SELECT shop_id, class_code, platform, order_id, order_row, settlement_row, total, difference
FROM shop_classified
WHERE class_code IN ('missing', 'pending')
QUALIFY row_number() OVER (
    PARTITION BY shop_id, class_code
    ORDER BY abs(difference) DESC, platform_rank, order_row, settlement_row
) = 1
