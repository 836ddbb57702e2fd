SELECT w.shop_id, w.file_name, run_stamp,
       format('{}-{}-{} {}:{}', run_stamp[1:4], run_stamp[5:6], run_stamp[7:8], run_stamp[10:11],
              run_stamp[12:13]) AS run_time_text,
       w.modified_at, coalesce(n.content, '') AS report_text,
       rank() OVER (PARTITION BY w.shop_id ORDER BY w.modified_at DESC) AS recency_rank
FROM (
    SELECT DISTINCT *, file_name[6:-6] AS run_stamp
    FROM report_files
    WHERE starts_with(file_name, '对账结果_') AND ends_with(file_name, '.xlsx')
) w
LEFT JOIN (SELECT DISTINCT * FROM report_files) n
    ON n.shop_id = w.shop_id AND n.file_name = '对账报告_' || run_stamp || '.txt'
