-- uses: first_lines, ledger
SELECT o.*, l.* EXCLUDE (order_id, shop_id) RENAME (loaded_at AS ledger_loaded_at),
       settlement_row IS NOT NULL AS has_settlement,
       (expected_net - coalesce(settled_amount, 0))::DECIMAL(20, 4) AS difference,
       CASE WHEN NOT has_settlement THEN 'missing'
            WHEN abs(difference) > 2 THEN 'pending'
            WHEN channel_fee > 0 AND abs(abs(difference) - channel_fee) <= 0.01 THEN 'fee'
            WHEN abs(difference) < 2 THEN 'matched'
            ELSE 'pending' END AS class_code,
       CASE class_code WHEN 'missing' THEN '❌ 数据缺失' WHEN 'pending' THEN '❌ 待查'
                       WHEN 'fee' THEN '⚠️ 手续费差异' ELSE '✅ 匹配' END AS classification,
       CASE WHEN class_code <> 'fee' THEN ''
            WHEN platform_fee > 0 AND abs(abs(difference) - platform_fee) <= 0.02 THEN '复合扣费'
            ELSE '支付渠道手续费' END AS subtag
FROM first_lines o
LEFT JOIN ledger l ON o.order_id IS NOT DISTINCT FROM l.order_id
