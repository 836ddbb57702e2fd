-- uses: shop_figures_in_words
SELECT shop_id,
       CASE WHEN missing_count > 0
            THEN format('最紧急的是{}笔数据缺失订单，涉及{}元，建议今天内处理。', missing_count, missing_text)
            WHEN orphan_count > 0 THEN '存在孤儿流水，建议联系支付渠道（PingPong）获取原始凭证。'
            WHEN pending_count > 0
            THEN format('存在{}笔待查差异，需进一步核实，建议优先核查差异最大的订单。', pending_count)
            ELSE '今日对账正常，无需人工干预。' END AS conclusion,
       concat_ws(
           chr(10),
           format('本次共对账{}笔订单，来自{}三个平台。其中：', row_count, platforms),
           '',
           if(missing_count > 0,
              format('- {}笔数据缺失，涉及金额约{}元，集中在{}，建议优先联系支付渠道核实。',
                     missing_count, missing_text, missing_platforms),
              '- 无数据缺失，所有订单均有支付记录。'),
           if(pending_count > 0,
              format('- {}笔待查，其中{}到账比预期多{}元（{}，总额{}元），建议核对相关平台报表。',
                     pending_count, pending_id, gap_text, pending_platform, total_text),
              '- 无待查差异。'),
           if(orphan_count > 0,
              format('- {}笔孤儿流水（{}元），平台无此订单号，建议联系PingPong提供原始凭证。',
                     orphan_count, orphan_text),
              '- 无孤儿流水。'),
           '',
           '综合判断：' || conclusion,
           if(matched_count > 0, format('（其中{}笔对账匹配正常，无需关注。）', matched_count), NULL)
       ) AS narrative
FROM shop_figures_in_words
JOIN (
    SELECT shop_id, string_agg(platform, '、' ORDER BY platform_rank) AS platforms,
           string_agg(platform, '、' ORDER BY platform_rank) FILTER (lacks) AS missing_platforms
    FROM (
        SELECT shop_id, platform, platform_rank, bool_or(class_code = 'missing') AS lacks
        FROM shop_classified
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (shop_id)
