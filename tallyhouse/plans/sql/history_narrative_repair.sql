WITH stamped AS (
    SELECT DISTINCT shop_id, ends_with(file_name, '.xlsx') AS is_workbook, content,
           file_name[6:20] AS stamp, try_strptime(stamp, '%Y%m%d_%H%M%S') AS moment
    FROM report_files
    WHERE regexp_full_match(file_name, '对账结果_\d{8}_\d{6}\.xlsx|对账报告_\d{8}_\d{6}\.txt')
      AND strftime(moment, '%Y%m%d_%H%M%S') = stamp AND year(moment) > 0
)
SELECT w.shop_id, w.stamp AS run_stamp, n.stamp AS narrative_stamp,
       date_diff('second', w.moment, n.moment)::INTEGER AS delay_seconds,
       coalesce(n.content, '') AS report_text
FROM (FROM stamped WHERE is_workbook) w
LEFT JOIN (FROM stamped WHERE NOT is_workbook) n
    ON n.shop_id = w.shop_id AND n.moment BETWEEN w.moment AND w.moment + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY w.shop_id, w.stamp ORDER BY n.moment) = 1
