-- uses: reconcile_shops
SELECT shop_id,
       concat_ws('  |  ', '总笔数: ' || row_count, '✅ 匹配: ' || matched_count,
                 '⚠️ 手续费差异: ' || fee_count, '❌ 待查: ' || pending_count,
                 '❌ 数据缺失: ' || missing_count, '🕊️ 孤儿流水: ' || orphan_count) AS footer,
       CASE WHEN anomaly_count = 0 THEN '🎉 无异常记录，所有差异均在阈值范围内。' END AS anomaly_notice,
       CASE WHEN orphan_count = 0 THEN '🎉 无孤儿流水，支付侧记录均有对应的平台订单。' END AS orphan_notice
FROM reconcile_shops
