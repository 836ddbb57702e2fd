-- uses: classified, orphans
WITH counts AS (
    SELECT count(*) AS n, count(*) FILTER (abs(difference) > 2) AS anomalies,
           (SELECT count(*) FROM orphans) AS orphaned,
           concat_ws('  |  ', '总笔数: ' || count(*),
                     '✅ 匹配: ' || count(*) FILTER (class_code = 'matched'),
                     '⚠️ 手续费差异: ' || count(*) FILTER (class_code = 'fee'),
                     '❌ 待查: ' || count(*) FILTER (class_code = 'pending'),
                     '❌ 数据缺失: ' || count(*) FILTER (class_code = 'missing')) AS classes
    FROM classified
),
texts(part, line_no, kind, line_text) AS (
    VALUES ('对账结果', 1, 'header',
            '订单号,平台,平台应收,平台手续费,预期净到账,支付到账,支付手续费,差异金额,差异归类,差异子标签'),
           ('异常清单', 1, 'header', '订单号,平台,平台应收,支付到账,差异金额,差异归类'),
           ('孤儿流水', 1, 'header', '支付流水号,关联订单号,到账金额,手续费,币种,建议处理动作')
    UNION ALL
    SELECT '对账结果', n + 3, 'footer', classes || '  |  🕊️ 孤儿流水: ' || orphaned FROM counts
    UNION ALL
    SELECT '异常清单', 2, 'notice', '🎉 无异常记录，所有差异均在阈值范围内。' FROM counts WHERE anomalies = 0
    UNION ALL
    SELECT '孤儿流水', 2, 'notice', '🎉 无孤儿流水，支付侧记录均有对应的平台订单。' FROM counts WHERE orphaned = 0
)
SELECT '对账结果' AS part,
       1 + row_number() OVER (ORDER BY platform_rank, order_row, settlement_row) AS line_no,
       'row' AS kind, platform, order_row, settlement_row, order_id, NULL AS line_text
FROM classified
UNION ALL
SELECT '异常清单',
       1 + row_number() OVER (ORDER BY abs(difference) DESC, platform_rank, order_row, settlement_row),
       'row', platform, order_row, settlement_row, order_id, NULL
FROM classified WHERE abs(difference) > 2
UNION ALL
SELECT '孤儿流水', 1 + row_number() OVER (ORDER BY settlement_row),
       'row', NULL, NULL, settlement_row, order_id, NULL
FROM orphans
UNION ALL
SELECT part, line_no, kind, NULL, NULL, NULL, NULL, line_text FROM texts
