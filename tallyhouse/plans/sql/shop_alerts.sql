-- uses: shop_figures_in_words
SELECT shop_id,
       CASE WHEN missing_count > 0 THEN 'missing' WHEN pending_count > 0 THEN 'pending'
            WHEN orphan_count > 0 THEN 'orphan' ELSE 'normal' END AS severity,
       array_to_string(CASE severity
           WHEN 'missing' THEN [
               '🚨 对账异常告警', format('数据缺失{}笔，涉及{}元', missing_count, missing_text),
               '最紧急订单：' || missing_id, format('待查{}笔，孤儿流水{}笔', pending_count, orphan_count),
               '请登录系统查看完整报告。']
           WHEN 'pending' THEN [
               '⚠️ 对账提醒', format('待查差异{}笔，孤儿流水{}笔', pending_count, orphan_count),
               '建议登录系统查看详情。']
           WHEN 'orphan' THEN [
               '⚠️ 对账提醒', format('存在孤儿流水{}笔', orphan_count), '建议联系PingPong获取原始凭证。']
           ELSE [format('✅ 今日对账正常，{}笔订单全部匹配。', row_count)] END, chr(10)) AS message,
       to_json({msg_type: 'text', content: {text: message}})::VARCHAR AS payload_json,
       if(alert_channel = 'dingtalk', 'dingtalk', 'feishu') AS channel,
       CASE WHEN coalesce(webhook_url, '') = '' THEN '未配置Webhook' END AS delivery_status
FROM shop_figures_in_words
LEFT JOIN shops USING (shop_id)
